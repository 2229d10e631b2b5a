WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER crawl + INTERVAL 5 MINUTE AS follows_pause
    FROM (SELECT DISTINCT * FROM detail_pages)
    WINDOW crawl AS (PARTITION BY run_id, city ORDER BY fetched_at)
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY run_id, city ORDER BY fetched_at) AS session
    FROM marked
)
SELECT run_id, city, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS captures,
    count(*) - count(html) AS failed
FROM numbered
GROUP BY run_id, city, session
