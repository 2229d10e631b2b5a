-- uses: trimmed_elements
SELECT capture_id, (row_number() OVER (PARTITION BY capture_id ORDER BY position))::INTEGER AS match_num, tag, text
FROM trimmed_elements
WHERE regexp_matches(own_text, 'm²|Energy Rating|Certificado')
