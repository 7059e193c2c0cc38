-- A word vector per vocabulary id (zeros when unknown), plus the padding id 0.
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
toks AS (
    SELECT record_id, unnest(t) AS term, generate_subscripts(t, 1) AS pos FROM (
        SELECT record_id,
               list_filter(string_split(regexp_replace(lower(abstract), '[!-&(-/:-@\[-`{-~\t\n]', ' ', 'g'), ' '),
                           lambda x: x <> '') AS t
        FROM paper_records WHERE abstract IS NOT NULL)
),
firsts AS (
    SELECT term, record_id AS fr, pos AS fp FROM (
        SELECT *, row_number() OVER (PARTITION BY term ORDER BY record_id, pos) AS o FROM toks) WHERE o = 1
),
stats AS (SELECT term, count(*) AS n FROM toks GROUP BY term),
vocab AS (
SELECT term, CAST(row_number() OVER (ORDER BY n DESC, fr, fp) AS INTEGER) AS term_id, n
FROM stats JOIN firsts USING (term)
)
SELECT term_id, term, coalesce(w.vector, list_transform(range(300), lambda x: CAST(0 AS FLOAT))) AS vector
FROM vocab LEFT JOIN wvec w ON w.word = vocab.term
UNION ALL SELECT 0, NULL, list_transform(range(300), lambda x: CAST(0 AS FLOAT))
