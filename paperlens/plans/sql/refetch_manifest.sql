WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS o,
           count(*) OVER (PARTITION BY url) AS attempts
    FROM listing_pages
)
SELECT url, year, month, day, status AS last_status, error AS last_error, attempts
FROM r WHERE o = 1 AND NOT coalesce(status = 200 AND html IS NOT NULL, false)
