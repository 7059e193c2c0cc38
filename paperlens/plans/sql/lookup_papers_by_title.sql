SELECT record_id, year, month, title FROM paper_records WHERE title = 'Title not found'
