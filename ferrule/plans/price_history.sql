-- Periods of one price per product, over every place where a price was seen.
WITH s AS (
  SELECT source_url, extracted_at AS t, CAST(starting_price AS DOUBLE) AS p FROM catalog_specs
  UNION ALL
  SELECT source_url,
    CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?') THEN TRY_CAST(extracted_at AS TIMESTAMPTZ) END,
    TRY_CAST(json_extract(CASE WHEN json_valid(price_info) THEN price_info END, '$.startingPrice') AS DOUBLE) FROM spec_documents
  UNION ALL
  SELECT url, fetched_at,
    TRY_CAST(replace(regexp_extract(regexp_replace(html, '<[^>]*>', '', 'g'), '(?i)Starting At[:\s]*\$?([0-9,]+(?:\.[0-9]+)?)', 1), ',', '') AS DOUBLE) FROM product_pages),
v AS (
  SELECT source_url, t, min(round(p, 2)) AS p FROM s
  WHERE trim(source_url) <> '' AND t IS NOT NULL AND round(p, 2) > 0 AND round(p, 2) < 100000000 GROUP BY source_url, t),
n AS (SELECT *, p IS DISTINCT FROM lag(p) OVER (PARTITION BY source_url ORDER BY t) AS starts FROM v),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY source_url ORDER BY t) AS period FROM n),
h AS (SELECT source_url, min(t) AS valid_from, min(p) AS price, count(*) AS sightings FROM g GROUP BY source_url, period)
SELECT source_url, valid_from, lead(valid_from) OVER w AS valid_to, price, round(price - lag(price) OVER w, 2) AS change, sightings
FROM h WINDOW w AS (PARTITION BY source_url ORDER BY valid_from)
