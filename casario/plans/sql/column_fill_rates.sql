WITH cells AS (
    SELECT run_id, column_name, value
    FROM (SELECT run_id, COLUMNS(* EXCLUDE (run_id))::TEXT FROM (SELECT DISTINCT * FROM bronze_listings))
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        title, price, area, bedrooms, bathrooms, location, description, property_type_detail, update_date, agency,
        energy_certificate
    ))
), rates AS (
    SELECT run_id, column_name, count(*) AS row_count, count(nullif(value, '')) AS filled,
        filled / row_count AS fill_rate
    FROM cells
    GROUP BY run_id, column_name
)
SELECT *, lag(fill_rate) OVER (PARTITION BY column_name ORDER BY run_id) AS previous_fill_rate
FROM rates
