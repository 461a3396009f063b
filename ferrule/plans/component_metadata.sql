-- Title, SKU and price from component metadata.
WITH c AS (SELECT DISTINCT ON (source_table, id) source_table, id, CASE WHEN json_valid(metadata) THEN metadata END AS m FROM component_specs)
SELECT source_table, id,
  CASE WHEN json_type(m, '$.title') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(m, '$.title') END AS title,
  CASE WHEN json_type(m, '$.sku') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(m, '$.sku') END AS sku,
  TRY_CAST(regexp_replace(CASE WHEN json_type(m, '$.price') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(m, '$.price') END, '[$,]', '', 'g') AS DOUBLE) AS price
FROM c
