SELECT 'flat' AS origin, record_id AS paper_id, year, month, title, authors, subjects, abstract, date
FROM paper_records
UNION ALL
SELECT 'nested', entry_id, year, month, title,
       CASE WHEN len(authors) > 0 THEN array_to_string(authors, ', ') END,
       CASE WHEN len(subjects) > 0 THEN array_to_string(subjects, '; ') END,
       abstract, CAST(NULL AS VARCHAR)
FROM nested_papers
