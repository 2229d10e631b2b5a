-- uses: silver_listings
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY operation, city ORDER BY run_id) AS run_num FROM silver_listings
), steps AS (
    SELECT now.operation, now.city, now.run_id, count(past.price_eur) AS matched,
        coalesce(geomean(now.price_eur / past.price_eur), 1) AS step_ratio
    FROM numbered AS now
    LEFT JOIN numbered AS past
        ON (past.operation, past.city, past.listing_id) = (now.operation, now.city, now.listing_id)
        AND past.run_num = now.run_num - 1
        AND now.price_eur <= 2 * past.price_eur
        AND past.price_eur <= 2 * now.price_eur
    GROUP BY ALL
)
SELECT *, 100 * product(step_ratio) OVER (PARTITION BY operation, city ORDER BY run_id) AS price_index
FROM steps
