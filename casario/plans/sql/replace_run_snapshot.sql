SELECT run_id, * EXCLUDE (run_id)
FROM bronze_listings
QUALIFY run_id < max(run_id) OVER () OR row_number() OVER (PARTITION BY run_id, url ORDER BY scraped_at, listing_id) = 1
