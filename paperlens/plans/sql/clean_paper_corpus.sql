-- Labels stripped; title and abstract lower-cased, split on ASCII punctuation and
-- white space, stop words removed and re-joined with single spaces.
SELECT record_id, year, month,
       replace(authors, 'Authors: ', '') AS authors,
       subjects,
       CASE WHEN title IS NULL THEN NULL ELSE array_to_string(list_filter(
           string_split_regex(replace(lower(replace(title, 'Title: ', '')), chr(13), ' '),
                              '[!-/:-@\[-`{-~\s\x{0B}]+'),
           lambda t: t <> '' AND NOT list_contains([{{ENGLISH_STOP_WORDS}}], t)), ' ') END AS clean_title,
       CASE WHEN abstract IS NULL THEN NULL ELSE array_to_string(list_filter(
           string_split_regex(replace(lower(replace(replace(abstract, 'Abstract : ', ''), 'Abstract' || chr(13) || ': ', '')), chr(13), ' '),
                              '[!-/:-@\[-`{-~\s\x{0B}]+'),
           lambda t: t <> '' AND NOT list_contains([{{ENGLISH_STOP_WORDS}}], t)), ' ') END AS clean_abstract
FROM paper_records
