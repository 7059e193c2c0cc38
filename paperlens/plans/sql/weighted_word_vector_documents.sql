-- Document vectors: TF-IDF-weighted sums of pretrained word vectors over cleaned abstracts.
WITH f AS (
    SELECT line_no, string_split_regex(regexp_replace(line, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'),
                                       '[\s\x{0B}\x{85}\pZ]+') AS p
    FROM word_vector_lines
),
v AS (
    SELECT line_no, p[1] AS word, p[2:] AS nums FROM f
    WHERE len(p) = 301 AND p[1] <> ''
      AND list_bool_and(list_transform(p[2:], lambda x:
              regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(x AS DOUBLE))))
),
wvec AS (
SELECT word, list_transform(nums, lambda x: CAST(x AS FLOAT)) AS vector, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS r FROM v
) WHERE r = 1
),
docs AS (SELECT record_id AS paper_id, array_to_string(list_filter(list_transform(list_filter(string_split_regex(abstract, '[\s\x{0B}\x{85}\pZ]+'), lambda w: w <> ''), lambda w: lower(regexp_replace(w, '[^a-zA-Z]', ' ', 'g'))), lambda w: NOT list_contains([{{ENGLISH_STOP_WORDS}}], w)), ' ') AS text FROM paper_records WHERE abstract IS NOT NULL),
tf AS (SELECT paper_id, term, count(*) AS n FROM (SELECT paper_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM docs) GROUP BY ALL),
nd AS (SELECT count(*) AS big_n FROM docs),
voc AS (SELECT term, ln((1 + any_value(big_n)) / (1 + count(*))) + 1 AS idf FROM tf, nd GROUP BY term),
w AS (SELECT paper_id, term, n * idf / sqrt(sum(n * idf * n * idf) OVER (PARTITION BY paper_id)) AS weight FROM tf JOIN voc USING (term)),
comp AS (SELECT w.paper_id, unnest(v.vector) AS x, generate_subscripts(v.vector, 1) AS i, w.weight FROM w JOIN wvec v ON v.word = w.term),
sums AS (SELECT paper_id, i, sum(weight * x) AS s FROM comp GROUP BY ALL),
dvec AS (SELECT paper_id, list(s ORDER BY i) AS vector FROM sums GROUP BY paper_id),
dv AS (SELECT d.paper_id, coalesce(v.vector, list_transform(range(300), lambda x: 0.0::DOUBLE)) AS vector FROM docs d LEFT JOIN dvec v USING (paper_id))
SELECT paper_id, vector FROM dv
