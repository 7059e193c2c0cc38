SELECT record_id, title, occurrence, first_record_id FROM (
    SELECT record_id, title,
           CAST(row_number() OVER w AS INTEGER) AS occurrence,
           first_value(record_id) OVER w AS first_record_id
    FROM paper_records WHERE title IS NOT NULL
    WINDOW w AS (PARTITION BY title ORDER BY crawled_at, record_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) WHERE occurrence >= 2
