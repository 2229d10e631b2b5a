-- uses: silver_listings
WITH known AS (
    SELECT now.run_id, now.listing_id, now.scraped_at,
        arg_max(past.area_m2, past.scraped_at) AS area_m2,
        arg_max(past.bedrooms, past.scraped_at) AS bedrooms,
        arg_max(past.bathrooms, past.scraped_at) AS bathrooms,
        arg_max(past.parish, past.scraped_at) AS parish,
        arg_max(past.agency, past.scraped_at) AS agency,
        list_count([now.area_m2::TEXT, now.bedrooms::TEXT, now.bathrooms::TEXT, now.parish, now.agency]) AS own
    FROM silver_listings AS now
    JOIN silver_listings AS past ON past.listing_id = now.listing_id AND past.scraped_at <= now.scraped_at
    GROUP BY ALL
)
SELECT * EXCLUDE (own),
    (list_count([area_m2::TEXT, bedrooms::TEXT, bathrooms::TEXT, parish, agency]) - own)::INTEGER AS filled
FROM known
