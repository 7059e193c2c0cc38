-- Entries per latest successful listing page and those lacking each field.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS o
        FROM listing_pages WHERE status = 200 AND html IS NOT NULL
    ) WHERE o = 1
),
clean AS (
    SELECT page_id, url, year, month, day,
           regexp_extract_all(regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>', '', 'g'),
                              '(?is)<dd\b[^>]*>(.*?)</dd\s*>', 1) AS es
    FROM latest
)
SELECT page_id, url, year, month, day, CAST(len(es) AS BIGINT) AS entries,
       CAST(len(list_filter(es, lambda e: NOT regexp_matches(e, '(?is)<div\b[^>]*class="list-authors"[^>]*>(.*?)</div\s*>'))) AS BIGINT) AS no_authors,
       CAST(len(list_filter(es, lambda e: NOT regexp_matches(e, '(?is)<div\b[^>]*class="list-subjects"[^>]*>(.*?)</div\s*>'))) AS BIGINT) AS no_subjects,
       CAST(len(list_filter(es, lambda e: NOT regexp_matches(e, '(?is)<p\b[^>]*class="mathjax"[^>]*>(.*?)</p\s*>'))) AS BIGINT) AS no_abstract
FROM clean
