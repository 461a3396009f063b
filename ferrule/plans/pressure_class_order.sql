-- Distinct pressure classes in numeric-aware order.
WITH v AS (SELECT DISTINCT pressure_class AS value FROM catalog_specs WHERE pressure_class IS NOT NULL),
k AS (SELECT value, CAST(CASE WHEN regexp_full_match(value, '\d+') THEN TRY_CAST(value AS BIGINT) ELSE 999 END AS BIGINT) AS sort_key FROM v)
SELECT value, sort_key, CAST(row_number() OVER (ORDER BY sort_key, value) AS INTEGER) AS position FROM k
