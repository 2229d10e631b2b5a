-- uses: current_listings
SELECT operation, property_type, city, parish, bedrooms, count(*) AS listings, median(price_eur) AS median_price_eur,
    median(price_eur / area_m2) AS median_eur_m2, avg(price_eur / area_m2) AS mean_eur_m2
FROM current_listings
WHERE price_eur IS NOT NULL AND area_m2 IS NOT NULL
GROUP BY ALL
