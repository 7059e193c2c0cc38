SELECT year, count(title) AS n,
       coalesce(string_agg(title, ', ' ORDER BY record_id) FILTER (WHERE title IS NOT NULL), '') AS titles
FROM paper_records WHERE year IS NOT NULL GROUP BY year
