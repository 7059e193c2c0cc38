SELECT year, count(*) AS n FROM paper_records WHERE year IS NOT NULL GROUP BY year
