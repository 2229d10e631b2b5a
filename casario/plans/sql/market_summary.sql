-- uses: silver_listings
SELECT run_id,
    CASE grouping(property_type, city) WHEN 0 THEN 'city' WHEN 1 THEN 'property_type' ELSE 'operation' END AS level,
    operation, property_type, city, count(*) AS listings, count(price_eur) AS priced,
    median(price_eur) AS median_price_eur, median(price_eur / area_m2) AS median_eur_m2
FROM silver_listings
GROUP BY run_id, operation, ROLLUP (property_type, city)
