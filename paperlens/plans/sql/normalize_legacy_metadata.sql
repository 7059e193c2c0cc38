SELECT record_id, title,
       replace(authors, 'Authors: ', '') AS authors,
       'cs' AS subjects,
       replace(abstract, 'Abstract : ', '') AS abstract,
       regexp_replace(split_part(date, ';', 1), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS date
FROM paper_records
