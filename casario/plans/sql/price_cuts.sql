-- uses: silver_listings
WITH compared AS (
    SELECT *, lag(price_eur) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS earlier
    FROM silver_listings
    WHERE price_eur IS NOT NULL
    QUALIFY earlier IS NOT NULL
)
SELECT run_id, operation, property_type, city, count(*) AS compared, count(*) FILTER (price_eur < earlier) AS cuts,
    count(*) FILTER (price_eur > earlier) AS rises, cuts / count(*) AS cut_share,
    median((earlier - price_eur) / earlier) FILTER (price_eur < earlier) AS median_cut
FROM compared
GROUP BY run_id, operation, property_type, city
