SELECT record_id, month, title, authors, subjects, abstract FROM paper_records WHERE year = 2023
