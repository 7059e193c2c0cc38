-- The de-duplicated paper table: per title key the earliest record, plus records without a key.
WITH r AS (
    SELECT record_id AS paper_id,
           nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') AS title,
           year, month, authors, subjects, abstract, crawled_at
    FROM paper_records
)
SELECT paper_id, title, year, month, authors, subjects, abstract, crawled_at FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY crawled_at, paper_id) AS o FROM r WHERE title IS NOT NULL
) WHERE o = 1
UNION ALL
SELECT paper_id, title, year, month, authors, subjects, abstract, crawled_at FROM r WHERE title IS NULL
