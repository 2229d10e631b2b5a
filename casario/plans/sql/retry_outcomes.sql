WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at, capture_id) AS attempt
    FROM (SELECT DISTINCT * FROM detail_pages)
), urls AS (
    SELECT run_id, min(attempt) FILTER (html IS NOT NULL) AS success,
        (epoch_us(min(fetched_at) FILTER (html IS NOT NULL)) - epoch_us(min(fetched_at))) / 1e6 AS wait
    FROM attempts
    GROUP BY run_id, url
)
SELECT run_id, count(*) AS urls, count(*) FILTER (success = 1) AS first_try, count(*) FILTER (success > 1) AS recovered,
    count(*) FILTER (success IS NULL) AS lost, avg(wait) FILTER (success > 1) AS mean_recovery_s
FROM urls
GROUP BY run_id
