-- The 10 most distinctive terms of each year, each year being one document.
WITH tf AS (
    SELECT year, term, count(*) AS n FROM (
        SELECT year, unnest(regexp_extract_all(lower(abstract), '[\pL\pN_]{2,}')) AS term
        FROM paper_records WHERE year IS NOT NULL AND abstract IS NOT NULL
    ) GROUP BY ALL
),
ny AS (SELECT count(DISTINCT year) AS y FROM tf),
voc AS (SELECT term, ln((1 + any_value(y)) / (1 + count(*))) + 1 AS idf FROM tf, ny GROUP BY term),
w AS (
    SELECT year, term, n * idf / sqrt(sum(n * idf * n * idf) OVER (PARTITION BY year)) AS weight
    FROM tf JOIN voc USING (term)
)
SELECT year, term, weight, CAST(rank AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY year ORDER BY round(weight, 9) DESC, term) AS rank FROM w
) WHERE rank <= 10
