WITH t AS (
    SELECT record_id,
           CASE WHEN year IS NULL OR year < 2013 OR year > 2023 THEN 'bad_year'
                WHEN month IS NULL OR month < 1 OR month > 12 THEN 'bad_month'
                WHEN tk IS NULL OR tk = '' OR tk = 'Title not found' THEN 'no_title'
                WHEN ab IS NULL OR ab = '' OR ab = 'NaN' THEN 'no_abstract' END AS reason
    FROM (SELECT *,
                 regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS tk,
                 regexp_replace(abstract, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS ab
          FROM paper_records)
)
SELECT record_id, reason IS NULL AS valid, reason FROM t
