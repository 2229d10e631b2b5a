-- uses: trimmed_elements
WITH found AS (
    SELECT *, '[class*=''price'']' AS selector FROM trimmed_elements WHERE contains(class, 'price')
    UNION ALL
    SELECT *, '[class*=''Price'']' FROM trimmed_elements WHERE contains(class, 'Price')
    UNION ALL
    SELECT *, '.price' FROM trimmed_elements WHERE 'price' IN classes
    UNION ALL
    SELECT *, '.preco' FROM trimmed_elements WHERE 'preco' IN classes
),
titles AS (
    SELECT capture_id, arg_min(text, position) AS title FROM trimmed_elements WHERE tag = 'title' GROUP BY capture_id
)
SELECT capture_id, selector, coalesce(title, '') AS page_title, count(*)::INTEGER AS matches,
       list(left(text, 50) ORDER BY position)[1] AS first_text, list(left(text, 50) ORDER BY position)[2] AS second_text
FROM found LEFT JOIN titles USING (capture_id)
GROUP BY capture_id, selector, title
