WITH split AS (
    SELECT DISTINCT *,
        regexp_extract(line, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([^ ]+) - ([^ ]+) - (.*)$',
            ['time', 'logger', 'level', 'message']) AS head,
        try_strptime(head['time'], '%Y-%m-%d %H:%M:%S,%g') AS logged_at
    FROM scraper_logs
), numbered AS (
    SELECT *, count(logged_at) OVER (PARTITION BY log_path ORDER BY line_no) AS record FROM split
)
SELECT log_path, min(line_no) AS line_no, min(logged_at) AS logged_at,
    arg_min(head['logger'], line_no) AS logger, arg_min(head['level'], line_no) AS level,
    string_agg(if(logged_at IS NULL, line, head['message']), chr(10) ORDER BY line_no) AS message
FROM numbered
WHERE record > 0
GROUP BY log_path, record
