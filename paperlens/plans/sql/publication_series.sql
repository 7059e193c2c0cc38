-- Publication curve points: papers per year, numbered in year order.
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS rank, year, count(*) AS n
FROM paper_records WHERE year IS NOT NULL GROUP BY year
