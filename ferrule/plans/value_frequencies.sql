-- Value frequencies of the six facet columns, ranked within each column.
WITH cells AS (
  SELECT 'valve_type' AS column_name, valve_type AS value FROM catalog_specs
  UNION ALL SELECT 'size_nominal', size_nominal FROM catalog_specs
  UNION ALL SELECT 'body_material', body_material FROM catalog_specs
  UNION ALL SELECT 'pressure_class', pressure_class FROM catalog_specs
  UNION ALL SELECT 'end_connection_inlet', end_connection_inlet FROM catalog_specs
  UNION ALL SELECT 'end_connection_outlet', end_connection_outlet FROM catalog_specs),
c AS (SELECT column_name, value, count(*) AS "rows" FROM cells WHERE value IS NOT NULL GROUP BY column_name, value)
SELECT column_name, value, "rows",
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY "rows" DESC, value ASC) AS INTEGER) AS rank
FROM c
