-- uses: parsed_bronze
WITH latest AS (
    SELECT *,
        string_split(location, ',') AS places,
        list_transform(
            [title, array_to_string(places[:-2], ','), places[-1], agency],
            lambda text: nullif(regexp_replace(text, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g'), '')
        ) AS texts,
        regexp_extract(update_date, '^Listing updated on (\d{1,2}) (\w+)$', ['day', 'month']) AS note,
        list_position(list_transform(range(1, 13), lambda m: monthname(make_date(2000, m, 1))), note['month']) AS month
    FROM parsed_bronze
    WHERE has_real_id
    QUALIFY row_number() OVER (PARTITION BY run_id, listing_id ORDER BY scraped_at DESC) = 1
)
SELECT run_id, listing_id, url, scraped_at, operation, property_type, city, texts[1] AS title, price_eur, area_m2,
    bedrooms, bathrooms, texts[2] AS neighbourhood, texts[3] AS parish, description, property_type_detail,
    range(0, 9)
        .list_transform(lambda back: try_cast((year(scraped_at) - back) || '-' || month || '-' || note['day'] AS DATE))
        .list_filter(lambda candidate: candidate <= scraped_at::DATE)
        .list_max() AS updated_on,
    texts[4] AS agency, energy_certificate
FROM latest
