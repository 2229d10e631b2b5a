-- uses: silver_listings
WITH spellings AS (
    SELECT city, parish, regexp_replace(lower(nfc_normalize(parish)), '[\s\v\x85\p{Z}]+', ' ', 'g') AS name,
        count(*) AS uses
    FROM silver_listings
    WHERE parish IS NOT NULL
    GROUP BY ALL
)
SELECT city, parish, first_value(parish) OVER (PARTITION BY city, name ORDER BY uses DESC, parish) AS canonical_parish,
    uses
FROM spellings
