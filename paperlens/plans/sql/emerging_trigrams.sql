-- Per year, the 20 trigrams whose count grew most over the previous year (count at least 3).
WITH lex AS (
    SELECT lower(trim(term)) AS term,
           bool_or(trim(tag) IN ('NN', 'NNS', 'NNP', 'NNPS', 'JJ')) AS keep
    FROM pos_lexicon GROUP BY 1
),
base AS (
    SELECT record_id, year,
           list_filter(
               string_split_regex(
                   lower(regexp_replace(abstract, '[^a-zA-Z\s\x{0B}\x{85}\pZ]', '', 'g')),
                   '[\s\x{0B}\x{85}\pZ]+'),
               lambda w: length(w) >= 3) AS words
    FROM paper_records
    WHERE year IS NOT NULL AND abstract IS NOT NULL
),
exploded AS (
    SELECT record_id, year, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM base
),
kept AS (
    SELECT e.record_id, e.year, e.word,
           row_number() OVER (PARTITION BY e.record_id ORDER BY e.pos) AS i
    FROM exploded e LEFT JOIN lex l ON e.word = l.term
    WHERE coalesce(l.keep, NOT (suffix(e.word, 'ly') OR suffix(e.word, 'ed')))
),
grams AS (
    SELECT a.year, a.word || '_' || b.word || '_' || c.word AS keyword
    FROM kept a
    JOIN kept b ON b.record_id = a.record_id AND b.i = a.i + 1
    JOIN kept c ON c.record_id = a.record_id AND c.i = a.i + 2
),
counts AS (SELECT year, keyword, count(*) AS n FROM grams GROUP BY year, keyword),
grown AS (
    SELECT c.year, c.keyword, c.n, coalesce(p.n, 0) AS prev_n, c.n - coalesce(p.n, 0) AS growth
    FROM counts c LEFT JOIN counts p ON p.year = c.year - 1 AND p.keyword = c.keyword
    WHERE c.n >= 3
)
SELECT year, keyword, n, prev_n, growth, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY growth DESC, n DESC, keyword) AS rank FROM grown
) WHERE rank <= 20
