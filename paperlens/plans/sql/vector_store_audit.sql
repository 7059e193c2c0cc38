WITH v AS (
    SELECT *, CASE model_id WHEN 'enc-mini-64' THEN 64 WHEN 'enc-tiny-32' THEN 32 END AS dim
    FROM paper_vectors
),
f AS (
    SELECT *, vector IS NOT NULL AND dim IS NOT NULL AND len(vector) = dim AS right_len,
           list_bool_and(list_transform(vector, lambda x: x = 0)) AS zero
    FROM v
),
rep AS (
    SELECT model_id, sum(c - 1)::BIGINT AS repeats
    FROM (SELECT model_id, paper_id, encoded_at, vector, count(*) AS c FROM paper_vectors GROUP BY ALL)
    GROUP BY model_id
),
usable AS (SELECT DISTINCT model_id, paper_id FROM f WHERE right_len AND NOT zero)
SELECT f.model_id, count(*) AS rows, any_value(rep.repeats) AS repeats,
       count_if(vector IS NULL) AS null_vectors,
       count_if(vector IS NOT NULL AND NOT right_len) AS bad_length,
       count_if(right_len AND zero) AS zero_vectors,
       (SELECT count(*) FROM usable u WHERE u.model_id = f.model_id) AS papers,
       (SELECT count(*) FROM paper_records p WHERE NOT EXISTS (
           SELECT 1 FROM usable u WHERE u.model_id = f.model_id AND u.paper_id = p.record_id)) AS missing
FROM f JOIN rep USING (model_id) GROUP BY f.model_id
