WITH numbers AS (
    SELECT DISTINCT *,
        regexp_extract(price, '^[\s\v\x85\p{Z}]*(\d+|\d{1,3}([,. \xA0]\d{3})+)[\s\v\x85\p{Z}]*€', 1)
            .regexp_replace('\D', '', 'g') AS price_digits,
        regexp_extract(area, '^[\s\v\x85\p{Z}]*(\d+|\d{1,3}([,. \xA0]\d{3})+)[\s\v\x85\p{Z}]*m²', 1)
            .regexp_replace('\D', '', 'g') AS area_digits
    FROM bronze_listings
)
SELECT * EXCLUDE (price_digits, area_digits),
    regexp_full_match(listing_id, '[0-9]+') AS has_real_id,
    CASE WHEN length(price_digits) BETWEEN 1 AND 12 THEN nullif(price_digits::BIGINT, 0) END AS price_eur,
    CASE WHEN length(area_digits) BETWEEN 1 AND 12 THEN nullif(area_digits::BIGINT, 0) END AS area_m2
FROM numbers
