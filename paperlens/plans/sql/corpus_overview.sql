SELECT count(*) AS papers,
       (SELECT list(DISTINCT year ORDER BY year) FROM paper_records WHERE year IS NOT NULL) AS years,
       count(DISTINCT title) AS distinct_titles
FROM paper_records
