-- Valid word-vector lines parsed; the last valid line of a word wins.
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
)
SELECT word, list_transform(nums, lambda x: CAST(x AS FLOAT)) AS vector, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY line_no DESC) AS r FROM v
) WHERE r = 1
