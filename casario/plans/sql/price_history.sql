-- uses: silver_listings
WITH priced AS (
    SELECT listing_id, scraped_at, price_eur,
        lag(price_eur) OVER in_time AS previous_price_eur,
        row_number() OVER in_time AS place,
        count(*) OVER (PARTITION BY listing_id) AS places
    FROM silver_listings
    WHERE price_eur IS NOT NULL
    WINDOW in_time AS (PARTITION BY listing_id ORDER BY scraped_at)
)
SELECT listing_id, (row_number() OVER in_time)::INTEGER AS version, price_eur, previous_price_eur,
    scraped_at AS valid_from,
    lead(scraped_at) OVER in_time AS valid_to,
    coalesce(lead(place) OVER in_time, places + 1) - place AS observations
FROM priced
WHERE price_eur IS DISTINCT FROM previous_price_eur
WINDOW in_time AS (PARTITION BY listing_id ORDER BY scraped_at)
