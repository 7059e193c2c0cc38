SELECT record_id, year, path_year,
       CASE WHEN year IS NOT NULL AND path_year IS NOT NULL THEN year = path_year END AS agrees
FROM (
    SELECT record_id, year,
           CAST(nullif(regexp_extract(source_file, '/([0-9]{4})/', 1), '') AS INTEGER) AS path_year
    FROM paper_records
)
