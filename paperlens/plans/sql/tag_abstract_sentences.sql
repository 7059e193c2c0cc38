-- Abstract sentences tagged with the first index of the same sentence text.
WITH s AS (
    SELECT record_id, unnest(l) AS sentence, generate_subscripts(l, 1) - 1 AS sentence_no FROM (
        SELECT record_id,
               list_filter(list_transform(string_split(abstract, '. '),
                   lambda p: regexp_replace(p, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')),
                   lambda p: p <> '') AS l
        FROM paper_records WHERE abstract IS NOT NULL)
)
SELECT record_id, CAST(sentence_no AS INTEGER) AS sentence_no, sentence,
       CAST(record_id AS VARCHAR) || '.' || CAST(min(sentence_no) OVER (PARTITION BY record_id, sentence) AS VARCHAR) AS tag,
       list_filter(string_split_regex(sentence, '[\s\x{0B}\x{85}\pZ]+'), lambda x: x <> '') AS tokens
FROM s
