-- Top 20 noun bigrams of each year's cleaned abstracts.
WITH lex AS (
    SELECT lower(trim(term)) AS term,
           bool_or(trim(tag) IN ('NN', 'NNS', 'NNP', 'NNPS')) AS keep
    FROM pos_lexicon GROUP BY 1
),
clean AS (
    SELECT record_id, year,
           array_to_string(list_filter(
               string_split_regex(replace(lower(replace(replace(abstract, 'Abstract : ', ''), 'Abstract' || chr(13) || ': ', '')), chr(13), ' '),
                                  '[!-/:-@\[-`{-~\s\x{0B}]+'),
               lambda t: t <> '' AND NOT list_contains([{{ENGLISH_STOP_WORDS}}], t)), ' ') AS txt
    FROM paper_records WHERE year IS NOT NULL AND abstract IS NOT NULL
),
base AS (
    SELECT record_id, year,
           list_filter(regexp_extract_all(txt, '[\pL\pN]+(?:[-''.][\pL\pN]+)*'),
                       lambda w: NOT list_contains([{{ENGLISH_STOP_WORDS}}], lower(w))) AS words
    FROM clean
),
exploded AS (
    SELECT record_id, year, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM base
),
kept AS (
    SELECT e.record_id, e.year, e.word,
           row_number() OVER (PARTITION BY e.record_id ORDER BY e.pos) AS i
    FROM exploded e LEFT JOIN lex l ON e.word = l.term
    WHERE coalesce(l.keep, NOT (suffix(e.word, 'ly') OR suffix(e.word, 'ed') OR suffix(e.word, 'ble')
                                OR suffix(e.word, 'ous') OR suffix(e.word, 'ive') OR suffix(e.word, 'ful')))
),
grams AS (
    SELECT a.year, a.word || '_' || b.word AS keyword
    FROM kept a JOIN kept b ON b.record_id = a.record_id AND b.i = a.i + 1
),
counts AS (SELECT year, keyword, count(*) AS n FROM grams GROUP BY year, keyword)
SELECT year, keyword, n, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, keyword) AS rank FROM counts
) WHERE rank <= 20
