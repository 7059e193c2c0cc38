-- Best paper per query, the whole query text being one document.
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
),
qtf AS (
    SELECT index_name, query_id, term, count(*) AS n FROM (
        SELECT index_name, query_id, unnest(regexp_extract_all(lower(query_text), '[\pL\pN_]{2,}')) AS term
        FROM search_queries WHERE query_text IS NOT NULL
    ) GROUP BY ALL
),
qw AS (
    SELECT index_name, query_id, term,
           n * idf / sqrt(sum(n * idf * n * idf) OVER (PARTITION BY index_name, query_id)) AS weight
    FROM qtf JOIN voc USING (index_name, term)
),
sc AS (
    SELECT query_id, paper_id, round(sum(qw.weight * w.weight), 6) AS score
    FROM qw JOIN w USING (index_name, term) GROUP BY ALL
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, paper_id) AS rank
        FROM sc WHERE score > 0
    ) WHERE rank = 1
)
SELECT b.query_id, b.paper_id, p.title, b.score FROM best b JOIN paper_records p ON p.record_id = b.paper_id
