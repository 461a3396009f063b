-- Distinct sizes in numeric-aware order.
WITH v AS (SELECT DISTINCT size_nominal AS value FROM catalog_specs WHERE size_nominal IS NOT NULL),
k AS (SELECT value,
  CASE WHEN regexp_full_match(value, '\d+(\.\d+)?') THEN CAST(value AS DOUBLE)
       WHEN regexp_full_match(value, '\d+/\d+') AND CAST(split_part(value, '/', 2) AS DOUBLE) <> 0
         THEN CAST(split_part(value, '/', 1) AS DOUBLE) / CAST(split_part(value, '/', 2) AS DOUBLE)
       ELSE 999.0 END AS sort_key FROM v)
SELECT value, sort_key, CAST(row_number() OVER (ORDER BY sort_key, value) AS INTEGER) AS position FROM k
