-- uses: parsed_bronze
WITH checked AS (
    SELECT listing_id, scraped_at, run_id, url,
        NOT has_real_id AS bad_id,
        NOT regexp_matches(concat(title, price, area, location, description), '[^\s\v\x85\p{Z}]') AS empty_page,
        regexp_matches(price, '[^\s\v\x85\p{Z}]') AND price_eur IS NULL AS bad_price,
        regexp_matches(area, '[^\s\v\x85\p{Z}]') AND area_m2 IS NULL AS bad_area,
        scraped_at > min(scraped_at) OVER (PARTITION BY run_id, url) AS repeated_url
    FROM parsed_bronze
)
SELECT listing_id, scraped_at, rule, run_id, url
FROM checked UNPIVOT (is_broken FOR rule IN (bad_id, empty_page, bad_price, bad_area, repeated_url))
WHERE is_broken
