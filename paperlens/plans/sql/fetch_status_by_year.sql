WITH u AS (
    SELECT year, url, count(*) AS f,
           count_if(status = 200 AND html IS NOT NULL) AS ok,
           count_if(status IS NOT NULL AND status <> 200) AS http,
           count_if(status IS NULL) AS raised
    FROM listing_pages GROUP BY year, url
)
SELECT year, count(*) AS urls, sum(f)::BIGINT AS fetches, sum(ok)::BIGINT AS ok,
       sum(http)::BIGINT AS http_failed, sum(raised)::BIGINT AS raised,
       count_if(ok = 0) AS days_without_page
FROM u GROUP BY year
