-- uses: current_listings
WITH counts AS (
    SELECT city, lower(agency) AS agency, count(*) AS listings
    FROM current_listings
    WHERE agency IS NOT NULL
    GROUP BY ALL
)
SELECT *, listings / sum(listings) OVER (PARTITION BY city) AS share,
    (rank() OVER (PARTITION BY city ORDER BY listings DESC))::INTEGER AS agency_rank
FROM counts
