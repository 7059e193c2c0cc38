-- Token ids per abstract: the last 64, zero-padded at the end.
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
stats AS (SELECT term, count(*) AS n FROM toks GROUP BY term),
vocab AS (
    SELECT term, CAST(row_number() OVER (ORDER BY n DESC, fr, fp) AS INTEGER) AS term_id
    FROM stats JOIN firsts USING (term)
),
seq AS (
    SELECT t.record_id, list(v.term_id ORDER BY t.pos) AS l
    FROM toks t JOIN vocab v USING (term) GROUP BY t.record_id
),
tail AS (
    SELECT p.record_id, coalesce(list_slice(s.l, greatest(len(s.l) - 63, 1), len(s.l)), []::INTEGER[]) AS l
    FROM paper_records p LEFT JOIN seq s USING (record_id) WHERE p.abstract IS NOT NULL
)
SELECT record_id, l || list_transform(range(64 - len(l)), lambda x: CAST(0 AS INTEGER)) AS ids FROM tail
