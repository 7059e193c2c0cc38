-- Nested paper rows (author and primary-subject lists) from listing pages.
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
),
entries AS (
    SELECT page_id, url, year, month, day, unnest(es) AS entry, CAST(generate_subscripts(es, 1) AS INTEGER) AS entry_no
    FROM clean
),
papers AS (
    SELECT page_id, entry_no, year, month, day,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-title mathjax"[^>]*>(.*?)</div\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS title,
           list_transform(regexp_extract_all(entry, '(?is)<a\b[^>]*href="[^"]*/search/cs\?searchtype=author[^"]*"[^>]*>(.*?)</a\s*>', 1), lambda x: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS authors,
           list_transform(regexp_extract_all(entry, '(?is)<span\b[^>]*class="primary-subject"[^>]*>(.*?)</span\s*>', 1), lambda x: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(x, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')) AS subjects,
           regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract_all(entry, '(?is)<p\b[^>]*class="mathjax"[^>]*>(.*?)</p\s*>', 1)[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS abstract
    FROM entries
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY year, month, day, entry_no, page_id) AS r FROM papers
)
SELECT page_id, entry_no, year, month, title, authors, subjects, abstract FROM ranked
WHERE title IS NULL OR r = 1
