-- Considered pages without a template match, with decoded titles.
WITH p AS (
  SELECT page_id, url,
    COALESCE(NULLIF(regexp_replace(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1), '<[^>]*>', '', 'g'), ''),
             NULLIF(regexp_replace(regexp_extract(html, '(?is)<h1\b[^>]*>(.*?)</h1\s*>', 1), '<[^>]*>', '', 'g'), ''), '') AS title
  FROM product_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> ''),
m AS ({template_match_pages})
SELECT page_id, url, replace(replace(replace(replace(title, '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&amp;', '&') AS title,
  TRUE AS needs_template
FROM p WHERE page_id NOT IN (SELECT page_id FROM m)
