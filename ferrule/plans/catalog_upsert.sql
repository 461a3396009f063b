-- The catalogue after merging the newest valid document per source_url.
WITH v AS (
  SELECT DISTINCT * FROM spec_documents
  WHERE COALESCE(regexp_replace(source_url, '^\s+|\s+$', '', 'g'), '') <> ''
    AND COALESCE(json_type(CASE WHEN json_valid(spec) THEN spec END) = 'OBJECT', FALSE)),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_url ORDER BY file_name DESC, doc_index DESC) AS r FROM v) WHERE r = 1),
jt AS (SELECT max(updated_at) AS t, max(id) AS m FROM catalog_specs),
newu AS (SELECT source_url, row_number() OVER (ORDER BY source_url) AS pos FROM w WHERE source_url NOT IN (SELECT source_url FROM catalog_specs))
SELECT c.source_url, c.spec_sheet_url, c.valve_type, c.size_nominal, c.body_material, c.pressure_class,
  c.end_connection_inlet, c.end_connection_outlet, c.starting_price, c.extracted_at, c.created_at, c.updated_at, c.id
FROM catalog_specs c WHERE c.source_url NOT IN (SELECT source_url FROM w)
UNION ALL
SELECT w.source_url, w.spec_sheet_url,
  CASE WHEN json_type(w.spec, '$.valveType') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.valveType') END, CASE WHEN json_type(w.spec, '$.size.nominalSize') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.size.nominalSize') END, CASE WHEN json_type(w.spec, '$.materials.bodyMaterial') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.materials.bodyMaterial') END,
  CASE WHEN json_type(w.spec, '$.pressureRating.pressureClass') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.pressureRating.pressureClass') END, CASE WHEN json_type(w.spec, '$.endConnections.inlet') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.endConnections.inlet') END, CASE WHEN json_type(w.spec, '$.endConnections.outlet') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(w.spec, '$.endConnections.outlet') END,
  CAST(TRY_CAST(json_extract(CASE WHEN json_valid(w.price_info) THEN w.price_info END, '$.startingPrice') AS DOUBLE) AS DECIMAL(10,2)),
  CASE WHEN regexp_full_match(w.extracted_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
    THEN TRY_CAST(w.extracted_at AS TIMESTAMPTZ) END,
  COALESCE(c.created_at, jt.t), jt.t, COALESCE(c.id, jt.m + newu.pos)
FROM w LEFT JOIN catalog_specs c ON c.source_url = w.source_url LEFT JOIN newu ON newu.source_url = w.source_url CROSS JOIN jt
