SELECT year, primary_subject, n, n / sum(n) OVER (PARTITION BY year) AS share FROM (
    SELECT year, primary_subject, count(*) AS n FROM paper_records
    WHERE year IS NOT NULL AND primary_subject IS NOT NULL GROUP BY year, primary_subject
)
