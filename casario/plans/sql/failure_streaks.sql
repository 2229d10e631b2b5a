WITH ordered AS (
    SELECT *, count(html) OVER crawl AS successes, row_number() OVER crawl AS place,
        lead(fetched_at) OVER crawl AS next_at
    FROM (SELECT DISTINCT * FROM detail_pages)
    WINDOW crawl AS (PARTITION BY run_id, city ORDER BY fetched_at, capture_id)
)
SELECT first(capture_id ORDER BY place) AS first_capture_id, run_id, city, min(fetched_at) AS started_at,
    max(fetched_at) AS ended_at, count(*) AS failures, last(next_at ORDER BY place) AS recovered_at
FROM ordered
WHERE html IS NULL
GROUP BY run_id, city, successes
HAVING count(*) >= 2
