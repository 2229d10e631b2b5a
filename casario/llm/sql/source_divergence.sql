WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
kept AS (
    SELECT lang, term, count(*) AS uses FROM occurrences GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
),
sources AS (
    SELECT DISTINCT lang, source FROM docs
),
counts AS (
    SELECT lang, source, term, coalesce(used.uses, 0) AS uses
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS uses FROM occurrences GROUP BY ALL) used USING (lang, source, term)
),
source_shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang, source) AS share FROM counts
),
lang_shares AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (uses + 5) // sum(uses + 5) OVER (PARTITION BY lang) AS share FROM kept
),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item, coalesce(sum(abs(p.share - q.share)), 0) AS value
    FROM sources one
    JOIN sources other ON other.lang = one.lang AND other.source <> one.source
    LEFT JOIN source_shares p ON p.lang = one.lang AND p.source = one.source
    LEFT JOIN source_shares q ON q.lang = one.lang AND q.source = other.source AND q.term = p.term
    GROUP BY one.lang, one.source, other.source
    UNION ALL
    SELECT lang, source, 'term', term, p.share - q.share
    FROM source_shares p JOIN lang_shares q USING (lang, term)
    WHERE p.uses > 0 AND p.share > q.share
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
