SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS rank, record_id, year, month, title
FROM paper_records ORDER BY record_id LIMIT 10
