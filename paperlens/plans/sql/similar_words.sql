-- Ten words nearest to the mean unit vector of each query's known words.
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
unit AS (SELECT word, list_transform(vector, lambda x: x / sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[]))) AS u FROM wvec),
qw AS (SELECT query_id, unnest(regexp_extract_all(query_text, '[\pL\pN]+(?:[-''.][\pL\pN]+)*')) AS word FROM search_queries WHERE query_text IS NOT NULL),
known AS (SELECT q.query_id, q.word, u.u FROM qw q JOIN unit u USING (word)),
comp AS (SELECT query_id, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM known),
tg AS (SELECT query_id, list(m ORDER BY i) AS t FROM (SELECT query_id, i, avg(x) AS m FROM comp GROUP BY ALL) GROUP BY query_id),
sc AS (
    SELECT tg.query_id, w.word,
           round(list_dot_product(tg.t, w.vector::DOUBLE[]) / (sqrt(list_dot_product(tg.t, tg.t)) * sqrt(list_dot_product(w.vector::DOUBLE[], w.vector::DOUBLE[]))), 6) AS cosine
    FROM tg, wvec w
    WHERE NOT EXISTS (SELECT 1 FROM qw WHERE qw.query_id = tg.query_id AND qw.word = w.word)
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, word, cosine FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, word) AS rank FROM sc
) WHERE rank <= 10
