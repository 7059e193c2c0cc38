-- Per index and term: document frequency and IDF.
WITH texts AS (
    SELECT 'abstract' AS index_name, record_id AS paper_id, abstract AS text
    FROM paper_records WHERE abstract IS NOT NULL
    UNION ALL
    SELECT 'all_fields', record_id, concat_ws('  ', title, authors, subjects, abstract, date)
    FROM paper_records
),
tf AS (
    SELECT index_name, paper_id, term, count(*) AS n FROM (
        SELECT index_name, paper_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM texts
    ) GROUP BY ALL
),
nd AS (SELECT index_name, count(*) AS big_n FROM texts GROUP BY 1),
voc AS (
    SELECT index_name, term, count(*) AS df, ln((1 + any_value(big_n)) / (1 + count(*))) + 1 AS idf
    FROM tf JOIN nd USING (index_name) GROUP BY index_name, term
),
w AS (
    SELECT index_name, paper_id, term, n,
           n * idf / sqrt(sum(n * idf * n * idf) OVER (PARTITION BY index_name, paper_id)) AS weight
    FROM tf JOIN voc USING (index_name, term)
)
SELECT index_name, term, df, idf FROM voc
