-- uses: current_listings
WITH placed AS (
    SELECT listing_id, operation, property_type, city, price_eur / area_m2 AS eur_m2,
        quantile_cont(eur_m2, 0.25) OVER market AS q1, quantile_cont(eur_m2, 0.75) OVER market AS q3
    FROM current_listings
    WINDOW market AS (PARTITION BY operation, property_type, city)
)
SELECT *, if(eur_m2 < q1, 'low', 'high') AS side
FROM placed
WHERE eur_m2 NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
