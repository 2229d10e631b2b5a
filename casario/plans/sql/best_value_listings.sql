-- uses: silver_listings
WITH offers AS (
    SELECT *, price_eur / area_m2 AS eur_m2
    FROM silver_listings
    QUALIFY run_id = max(run_id) OVER (PARTITION BY operation, property_type, city)
)
SELECT operation, property_type, city, parish,
    (row_number() OVER (PARTITION BY operation, property_type, city, parish ORDER BY eur_m2, listing_id))::INTEGER
        AS value_rank,
    listing_id, price_eur, area_m2, eur_m2
FROM offers
WHERE eur_m2 IS NOT NULL AND parish IS NOT NULL
QUALIFY value_rank <= 3
