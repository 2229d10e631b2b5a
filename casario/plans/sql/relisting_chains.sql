-- uses: current_listings
WITH RECURSIVE predecessors AS (
    SELECT own.listing_id, first(other.listing_id ORDER BY other.scraped_at DESC, other.listing_id) AS predecessor_id
    FROM current_listings AS own
    JOIN current_listings AS other USING (operation, property_type, city, parish, title, area_m2)
    WHERE other.run_id < own.first_run_id
    GROUP BY own.listing_id
), ancestors AS (
    SELECT listing_id, predecessor_id, predecessor_id AS original_id, 1 AS relistings FROM predecessors
    UNION ALL
    SELECT chain.listing_id, chain.predecessor_id, step.predecessor_id, relistings + 1
    FROM ancestors AS chain JOIN predecessors AS step ON step.listing_id = chain.original_id
)
SELECT chain.*, original.first_seen_at AS original_first_seen_at, own.price_eur - original.price_eur AS price_change_eur
FROM ancestors AS chain
JOIN current_listings AS own ON own.listing_id = chain.listing_id
JOIN current_listings AS original ON original.listing_id = chain.original_id
QUALIFY relistings = max(relistings) OVER (PARTITION BY chain.listing_id)
