-- uses: silver_listings, market_runs
WITH marked AS (
    SELECT *, lag(run_id) OVER in_market IS DISTINCT FROM previous_run_id AS starts_spell
    FROM silver_listings JOIN market_runs USING (operation, property_type, city, run_id)
    WINDOW in_market AS (PARTITION BY listing_id, operation, property_type, city ORDER BY run_id)
), numbered AS (
    SELECT *, sum(starts_spell::INTEGER) OVER in_market AS spell
    FROM marked
    WINDOW in_market AS (PARTITION BY listing_id, operation, property_type, city ORDER BY run_id)
)
SELECT listing_id, min(run_id) AS first_run_id, max(run_id) AS last_run_id, operation, property_type, city,
    count(*)::INTEGER AS runs,
    (arg_max(scraped_at, run_id)::DATE - arg_min(scraped_at, run_id)::DATE)::INTEGER AS days,
    count(next_run_id) = count(*) AS ended
FROM numbered
GROUP BY listing_id, operation, property_type, city, spell
