WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
        coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS MATERIALIZED (
    SELECT document, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
kept AS (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT document) >= 30),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS MATERIALIZED (
    SELECT *,
        1 + 1000000000 * (n + 5) // (sum(n) OVER own + 5 * count(*) OVER own) AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
            // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER own) AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang)
    WHERE a.source <> b.source
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
