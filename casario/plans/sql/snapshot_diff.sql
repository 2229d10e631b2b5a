-- uses: silver_listings, market_runs
WITH placed AS (
    SELECT * FROM silver_listings JOIN market_runs USING (operation, property_type, city, run_id)
), earlier AS (
    SELECT operation, property_type, city, next_run_id AS run_id, listing_id, placed.run_id AS previous_run_id,
        price_eur AS old_price_eur, true AS was_there
    FROM placed WHERE next_run_id IS NOT NULL
), later AS (
    SELECT operation, property_type, city, run_id, listing_id, previous_run_id,
        price_eur AS new_price_eur, true AS is_there
    FROM placed WHERE previous_run_id IS NOT NULL
)
SELECT operation, property_type, city, run_id, listing_id, previous_run_id,
    CASE WHEN was_there IS NULL THEN 'arrived' WHEN is_there IS NULL THEN 'departed' ELSE 'repriced' END AS change,
    old_price_eur, new_price_eur
FROM earlier FULL JOIN later USING (operation, property_type, city, run_id, listing_id, previous_run_id)
WHERE was_there IS NULL OR is_there IS NULL OR old_price_eur <> new_price_eur
