-- Typed columns of every spec document.
WITH d AS (SELECT file_name, doc_index, extracted_at, CASE WHEN json_valid(spec) THEN spec END AS spec FROM spec_documents)
SELECT file_name, doc_index,
  CASE WHEN json_type(spec, '$.valveType') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(spec, '$.valveType') END AS valve_type,
  CASE WHEN json_type(spec, '$.size.nominalSize') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(spec, '$.size.nominalSize') END AS size_nominal,
  CASE WHEN json_type(spec, '$.materials.bodyMaterial') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(spec, '$.materials.bodyMaterial') END AS body_material,
  TRY_CAST(json_extract(spec, '$.pressureRating.maxOperatingPressure') AS DOUBLE) AS max_pressure,
  CASE WHEN json_type(spec, '$.pressureRating.pressureUnit') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(spec, '$.pressureRating.pressureUnit') END AS pressure_unit,
  CASE WHEN regexp_full_match(extracted_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
    THEN TRY_CAST(extracted_at AS TIMESTAMPTZ) END AS extracted_at
FROM d
