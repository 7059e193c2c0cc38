SELECT year, month, count(*) AS n FROM paper_records
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
