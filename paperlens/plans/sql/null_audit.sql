SELECT column_name, nulls, nan_text FROM (
    SELECT 1 AS o, 'record_id' AS column_name, count_if(record_id IS NULL) AS nulls, 0 AS nan_text FROM paper_records
    UNION ALL SELECT 2, 'source_file', count_if(source_file IS NULL), count_if(source_file = 'NaN') FROM paper_records
    UNION ALL SELECT 3, 'year', count_if(year IS NULL), 0 FROM paper_records
    UNION ALL SELECT 4, 'month', count_if(month IS NULL), 0 FROM paper_records
    UNION ALL SELECT 5, 'title', count_if(title IS NULL), count_if(title = 'NaN') FROM paper_records
    UNION ALL SELECT 6, 'authors', count_if(authors IS NULL), count_if(authors = 'NaN') FROM paper_records
    UNION ALL SELECT 7, 'subjects', count_if(subjects IS NULL), count_if(subjects = 'NaN') FROM paper_records
    UNION ALL SELECT 8, 'primary_subject', count_if(primary_subject IS NULL), count_if(primary_subject = 'NaN') FROM paper_records
    UNION ALL SELECT 9, 'abstract', count_if(abstract IS NULL), count_if(abstract = 'NaN') FROM paper_records
    UNION ALL SELECT 10, 'date', count_if(date IS NULL), count_if(date = 'NaN') FROM paper_records
    UNION ALL SELECT 11, 'crawled_at', count_if(crawled_at IS NULL), 0 FROM paper_records
)
