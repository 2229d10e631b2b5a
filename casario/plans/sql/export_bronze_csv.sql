SELECT run_id, nullif(COLUMNS(['listing_id', 'url']), '') AS '\0', scraped_at,
    nullif(COLUMNS(['operation', 'property_type', 'city', 'title', 'price', 'area']), '') AS '\0',
    bedrooms, bathrooms,
    nullif(COLUMNS(['location', 'description', 'property_type_detail']), '') AS '\0',
    nullif(COLUMNS(['update_date', 'agency', 'energy_certificate']), '') AS '\0'
FROM bronze_listings
