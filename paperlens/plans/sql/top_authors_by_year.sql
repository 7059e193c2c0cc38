WITH names AS (
    SELECT record_id, year,
           list_distinct(list_filter(list_transform(string_split(replace(authors, 'Authors: ', ''), ','),
                                        lambda n: regexp_replace(n, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')),
                         lambda n: n <> '')) AS ns
    FROM paper_records WHERE year IS NOT NULL AND authors IS NOT NULL
),
counts AS (SELECT year, unnest(ns) AS author FROM names),
agg AS (SELECT year, author, count(*) AS n FROM counts GROUP BY year, author)
SELECT year, author, n, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, author) AS rank FROM agg
) WHERE rank <= 10
