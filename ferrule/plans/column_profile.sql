-- Distinct, total and NULL counts of the six facet columns.
WITH cells AS (
  SELECT 'valve_type' AS column_name, valve_type AS value FROM catalog_specs
  UNION ALL SELECT 'size_nominal', size_nominal FROM catalog_specs
  UNION ALL SELECT 'body_material', body_material FROM catalog_specs
  UNION ALL SELECT 'pressure_class', pressure_class FROM catalog_specs
  UNION ALL SELECT 'end_connection_inlet', end_connection_inlet FROM catalog_specs
  UNION ALL SELECT 'end_connection_outlet', end_connection_outlet FROM catalog_specs)
SELECT column_name, count(DISTINCT value) AS distinct_values, count(*) AS total_rows,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_rows
FROM cells GROUP BY column_name
