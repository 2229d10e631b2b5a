-- uses: silver_listings
SELECT *, lag(run_id) OVER market AS previous_run_id, lead(run_id) OVER market AS next_run_id
FROM (SELECT DISTINCT operation, property_type, city, run_id FROM silver_listings)
WINDOW market AS (PARTITION BY operation, property_type, city ORDER BY run_id)
