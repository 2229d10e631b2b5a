-- uses: current_listings
WITH dwellings AS (
    SELECT * FROM current_listings WHERE price_eur IS NOT NULL AND area_m2 IS NOT NULL
)
SELECT own.listing_id,
    (row_number() OVER by_nearness)::INTEGER AS comparable_rank,
    other.listing_id AS comparable_id, abs(own.area_m2 - other.area_m2) AS area_gap_m2,
    other.price_eur / other.area_m2 AS comparable_eur_m2
FROM dwellings AS own JOIN dwellings AS other USING (operation, property_type, city, bedrooms)
WHERE own.listing_id <> other.listing_id
WINDOW by_nearness AS (PARTITION BY own.listing_id ORDER BY abs(own.area_m2 - other.area_m2), other.listing_id)
QUALIFY comparable_rank <= 5
