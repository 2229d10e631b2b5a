-- uses: trimmed_elements
WITH marked AS (
    SELECT *, 'name' IN classes AND EXISTS (
        SELECT 1 FROM trimmed_elements box
        WHERE box.capture_id = element.capture_id AND 'professional-name' IN box.classes
          AND box.position < element.position AND element.position < box.stop
    ) AS is_agency
    FROM trimmed_elements element
),
firsts AS (
    SELECT capture_id,
           arg_min(text, position) FILTER ('main-info__title-main' IN classes) AS title,
           arg_min(text, position) FILTER ('info-data-price' IN classes) AS price,
           arg_min(text, position) FILTER (contains(own_text, 'm²')) AS area,
           arg_min(text, position) FILTER ('main-info__title-minor' IN classes) AS location,
           arg_min(if(length(text) > 200, left(text, 200) || '...', text), position)
               FILTER ('adCommentsLanguage' IN classes) AS description,
           arg_min(text, position) FILTER ('stats-text' IN classes) AS update_date,
           arg_min(text, position) FILTER (is_agency) AS agency
    FROM marked
    GROUP BY capture_id
)
SELECT capture_id, coalesce(COLUMNS(* EXCLUDE capture_id), '') FROM firsts
