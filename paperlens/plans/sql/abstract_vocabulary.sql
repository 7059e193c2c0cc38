-- Sequence-model vocabulary: terms numbered from 1 by falling count, ties by first appearance.
WITH toks AS (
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
stats AS (SELECT term, count(*) AS n FROM toks GROUP BY term)
SELECT term, CAST(row_number() OVER (ORDER BY n DESC, fr, fp) AS INTEGER) AS term_id, n
FROM stats JOIN firsts USING (term)
