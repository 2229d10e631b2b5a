WITH gaps AS (
    SELECT run_id, city,
        (epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY run_id, city ORDER BY fetched_at)) / 1e6
            AS gap
    FROM (SELECT DISTINCT * FROM detail_pages)
)
SELECT run_id, city, count(*) AS captures, min(gap) AS min_gap_s, avg(gap) AS mean_gap_s, median(gap) AS median_gap_s,
    max(gap) AS max_gap_s, count(*) FILTER (gap < 8) AS short_gaps
FROM gaps
GROUP BY run_id, city
