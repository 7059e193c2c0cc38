-- Listing entries whose normalized title is missing from the archive.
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
           CASE WHEN regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-title mathjax"[^>]*>(.*?)</div\s*>', 1)[1] IS NOT NULL THEN array_to_string(list_filter(list_transform(string_split_regex(regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-title mathjax"[^>]*>(.*?)</div\s*>', 1)[1], '<[^>]*>'), lambda n: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')), lambda n: n <> ''), ' ') END AS title,
           CASE WHEN regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-authors"[^>]*>(.*?)</div\s*>', 1)[1] IS NOT NULL THEN array_to_string(list_filter(list_transform(string_split_regex(regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-authors"[^>]*>(.*?)</div\s*>', 1)[1], '<[^>]*>'), lambda n: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')), lambda n: n <> ''), ' ') END AS authors,
           CASE WHEN regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-subjects"[^>]*>(.*?)</div\s*>', 1)[1] IS NOT NULL THEN array_to_string(list_filter(list_transform(string_split_regex(regexp_extract_all(entry, '(?is)<div\b[^>]*class="list-subjects"[^>]*>(.*?)</div\s*>', 1)[1], '<[^>]*>'), lambda n: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')), lambda n: n <> ''), ' ') END AS subjects,
           CASE WHEN regexp_extract_all(entry, '(?is)<p\b[^>]*class="mathjax"[^>]*>(.*?)</p\s*>', 1)[1] IS NOT NULL THEN array_to_string(list_filter(list_transform(string_split_regex(regexp_extract_all(entry, '(?is)<p\b[^>]*class="mathjax"[^>]*>(.*?)</p\s*>', 1)[1], '<[^>]*>'), lambda n: regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(n, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&amp;', '&'), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g')), lambda n: n <> ''), ' ') END AS abstract
    FROM entries
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY year, month, day, entry_no, page_id) AS r FROM papers
)
, lp AS (SELECT page_id, entry_no, year, month, title, authors, subjects, abstract FROM ranked WHERE title IS NULL OR r = 1)
SELECT page_id, entry_no, year, month, nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') AS title FROM lp
WHERE nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') IS NOT NULL
  AND nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') NOT IN (SELECT nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') FROM paper_records WHERE nullif(nullif(regexp_replace(replace(title, 'Title: ', ''), '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), ''), 'Title not found') IS NOT NULL)
