-- uses: silver_listings
SELECT listing_id, * EXCLUDE (listing_id),
    min(scraped_at) OVER listing AS first_seen_at,
    min(run_id) OVER listing AS first_run_id,
    count(*) OVER listing AS runs_seen
FROM silver_listings
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY scraped_at = max(scraped_at) OVER listing
