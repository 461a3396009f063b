-- End-connection values over inlet and outlet together.
WITH v AS (
  SELECT end_connection_inlet AS value FROM catalog_specs
  UNION ALL SELECT end_connection_outlet FROM catalog_specs),
c AS (SELECT value, count(*) AS occurrences FROM v WHERE value IS NOT NULL GROUP BY value)
SELECT value, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, value ASC) AS INTEGER) AS rank FROM c
