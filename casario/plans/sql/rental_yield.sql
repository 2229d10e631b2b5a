-- uses: current_listings
WITH sides AS (
    SELECT operation, city, parish, property_type, count(*) AS listings, median(price_eur / area_m2) AS eur_m2
    FROM current_listings
    WHERE price_eur IS NOT NULL AND area_m2 IS NOT NULL
    GROUP BY ALL
)
SELECT city, parish, property_type, sale.listings AS sale_listings, rent.listings AS rent_listings,
    sale.eur_m2 AS sale_eur_m2, rent.eur_m2 AS rent_eur_m2, 12 * rent.eur_m2 / sale.eur_m2 AS gross_yield
FROM sides AS sale JOIN sides AS rent USING (city, parish, property_type)
WHERE sale.operation = 'sale' AND rent.operation = 'rent'
