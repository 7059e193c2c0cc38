-- One current usable vector per paper and model.
WITH u AS (
    SELECT * FROM paper_vectors
    WHERE vector IS NOT NULL
      AND len(vector) = CASE model_id WHEN 'enc-mini-64' THEN 64 WHEN 'enc-tiny-32' THEN 32 END
)
SELECT paper_id, model_id, encoded_at, CAST(len(vector) AS INTEGER) AS dim, vector FROM (
    SELECT *, row_number() OVER (PARTITION BY paper_id, model_id ORDER BY encoded_at DESC) AS r FROM u
) WHERE r = 1
