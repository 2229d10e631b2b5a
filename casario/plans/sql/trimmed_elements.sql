-- Reads the result of listing_page_elements, as SQL cannot take HTML apart.
SELECT * REPLACE (regexp_replace(text, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS text),
       regexp_split_to_array(class, '[ \t\n\f\r]') AS classes
FROM listing_page_elements
