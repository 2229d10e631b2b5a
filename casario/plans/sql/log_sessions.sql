-- uses: parse_scraper_logs
WITH numbered AS (
    SELECT *,
        count(*) FILTER (message LIKE 'Logger setup completed%') OVER (PARTITION BY log_path ORDER BY line_no)
            AS session
    FROM parse_scraper_logs
), opened AS (
    SELECT *, min(line_no) FILTER (message LIKE 'CSV created:%') OVER (PARTITION BY log_path, session) AS opening_line
    FROM numbered
    WHERE session > 0
), sessions AS (
    SELECT log_path, min(line_no) AS first_line, arg_min(logged_at, line_no) AS started_at,
        min(message) FILTER (line_no = opening_line) AS opening,
        min(logged_at) FILTER (line_no = opening_line) AS opened_at,
        arg_min(logged_at, line_no) FILTER (line_no > opening_line AND message LIKE 'CSV file closed%') AS closed_at,
        count(*) FILTER (level = 'ERROR') AS errors
    FROM opened
    GROUP BY log_path, session
)
SELECT log_path, first_line AS line_no, started_at, regexp_extract_all(opening, '/run_([^/]*)/', 1)[1] AS run_id,
    (epoch_ms(opened_at) - epoch_ms(started_at)) / 1e3 AS startup_s,
    (epoch_ms(closed_at) - epoch_ms(opened_at)) / 1e3 AS work_s,
    errors,
    CASE WHEN closed_at IS NOT NULL THEN 'closed' WHEN opened_at IS NOT NULL THEN 'unclosed' ELSE 'not_opened' END
        AS outcome
FROM sessions
