SELECT run_id, * EXCLUDE (run_id)
FROM bronze_listings
WHERE regexp_full_match(listing_id, '[0-9]+')
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1
