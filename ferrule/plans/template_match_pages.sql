-- Best active template per fetched page when its weighted score reaches 0.7.
WITH p AS (
  SELECT page_id, url, html,
    COALESCE(NULLIF(regexp_replace(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title\s*>', 1), '<[^>]*>', '', 'g'), ''),
             NULLIF(regexp_replace(regexp_extract(html, '(?is)<h1\b[^>]*>(.*?)</h1\s*>', 1), '<[^>]*>', '', 'g'), ''), '') AS title
  FROM product_pages WHERE http_status = 200 AND html IS NOT NULL AND html <> ''),
t AS (
  SELECT template_id, usage_count, success_rate,
    COALESCE(CAST(json_extract(template_data, '$.pagePatterns.titleKeywords') AS VARCHAR[]), []) AS tk,
    COALESCE(CAST(json_extract(template_data, '$.pagePatterns.urlPatterns') AS VARCHAR[]), []) AS up,
    COALESCE(CAST(json_extract(template_data, '$.pagePatterns.htmlMarkers') AS VARCHAR[]), []) AS hm
  FROM extraction_templates WHERE is_active),
s AS (
  SELECT p.page_id, t.template_id, t.usage_count, t.success_rate,
    0.0::DOUBLE
      + CASE WHEN len(tk) > 0 THEN 0.3::DOUBLE * (len(list_filter(tk, lambda k: contains(lower(p.title), lower(k))))::DOUBLE / len(tk)) ELSE 0.0::DOUBLE END
      + CASE WHEN len(up) > 0 THEN 0.2::DOUBLE * (len(list_filter(up, lambda k: contains(lower(p.url), lower(k))))::DOUBLE / len(up)) ELSE 0.0::DOUBLE END
      + CASE WHEN len(hm) > 0 THEN 0.3::DOUBLE * (len(list_filter(hm, lambda k: contains(lower(p.html), lower(k))))::DOUBLE / len(hm)) ELSE 0.0::DOUBLE END AS sc,
    0.0::DOUBLE + CASE WHEN len(tk) > 0 THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END + CASE WHEN len(up) > 0 THEN 0.2::DOUBLE ELSE 0.0::DOUBLE END
      + CASE WHEN len(hm) > 0 THEN 0.3::DOUBLE ELSE 0.0::DOUBLE END + 0.2::DOUBLE AS w
  FROM p CROSS JOIN t),
b AS (
  SELECT page_id, template_id, usage_count, success_rate,
    CASE WHEN success_rate IS NOT NULL AND success_rate <> 0 THEN (sc / w) * (0.7::DOUBLE + 0.3::DOUBLE * CAST(success_rate AS DOUBLE)) ELSE sc / w END AS score
  FROM s),
r AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY score DESC, success_rate DESC NULLS LAST, usage_count DESC, template_id) AS k FROM b)
SELECT page_id, template_id, score FROM r WHERE k = 1 AND score >= 0.7
