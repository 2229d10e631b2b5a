WITH captures AS (
    SELECT 'result' AS kind, run_id, url, capture_id, fetched_at, html FROM result_pages
    UNION
    SELECT 'detail', run_id, url, capture_id, fetched_at, html FROM detail_pages
)
SELECT kind, run_id, url,
    if(html IS NULL, NULL, capture_id) AS capture_id,
    if(html IS NULL, NULL, fetched_at) AS fetched_at,
    length(html)::INTEGER AS html_length,
    count(*) OVER page AS attempts,
    count(*) OVER page - count(html) OVER page AS failures
FROM captures
WINDOW page AS (PARTITION BY kind, run_id, url)
QUALIFY row_number() OVER (page ORDER BY html IS NULL, captures.fetched_at DESC, captures.capture_id DESC) = 1
