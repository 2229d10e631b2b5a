-- uses: listing_spells
WITH counts AS (
    SELECT operation, property_type, point.days,
        count(*) AS at_risk,
        count(*) FILTER (spell.days = point.days AND ended) AS departed,
        count(*) FILTER (spell.days = point.days AND NOT ended) AS censored
    FROM (SELECT DISTINCT operation, property_type, days FROM listing_spells) AS point
    JOIN listing_spells AS spell USING (operation, property_type)
    WHERE spell.days >= point.days
    GROUP BY ALL
)
SELECT *, product(1 - departed / at_risk) OVER (PARTITION BY operation, property_type ORDER BY days) AS survival
FROM counts
