WITH rep AS (
    SELECT record_id FROM (
        SELECT record_id, row_number() OVER (PARTITION BY title ORDER BY crawled_at, record_id) AS o
        FROM paper_records WHERE title IS NOT NULL
    ) WHERE o >= 2
),
t AS (
    SELECT p.*, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder,
           regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS tk,
           regexp_replace(abstract, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS ab,
           r.record_id IS NOT NULL AS is_rep
    FROM paper_records p LEFT JOIN rep r USING (record_id)
)
SELECT folder, count(*) AS rows,
       count_if(tk IS NULL OR tk = '' OR tk = 'Title not found') AS no_title,
       count_if(abstract IS NULL OR ab = '' OR abstract = 'NaN') AS no_abstract,
       count_if(is_rep) AS repeated_title
FROM t GROUP BY folder
