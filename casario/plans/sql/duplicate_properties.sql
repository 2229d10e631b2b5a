-- uses: current_listings
WITH RECURSIVE matches AS (
    SELECT own.listing_id AS a, other.listing_id AS b
    FROM current_listings AS own
    JOIN current_listings AS other USING (operation, property_type, city, parish, neighbourhood, bedrooms)
    WHERE abs(own.area_m2 - other.area_m2) <= 2
        AND 100 * own.price_eur <= 103 * other.price_eur
        AND 100 * other.price_eur <= 103 * own.price_eur
), reached (listing_id, other_id) AS (
    SELECT listing_id, listing_id FROM current_listings
    UNION
    SELECT listing_id, b FROM reached JOIN matches ON a = other_id
)
SELECT listing_id, min(other_id) AS property_id, count(*) AS listings
FROM reached
GROUP BY listing_id
