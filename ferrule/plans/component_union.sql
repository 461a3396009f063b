-- Component rows with parsable tech_specs objects, spec fields as text.
WITH c AS (SELECT DISTINCT ON (source_table, id) source_table, id, source_url, component_type,
    CASE WHEN json_valid(tech_specs) THEN tech_specs END AS ts FROM component_specs)
SELECT source_table, id, source_url, component_type,
  CASE WHEN json_type(ts, '$.size') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.size') END AS size, CASE WHEN json_type(ts, '$.item') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.item') END AS item, CASE WHEN json_type(ts, '$.pressure_rating') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.pressure_rating') END AS pressure_rating, CASE WHEN json_type(ts, '$.pressure_class') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.pressure_class') END AS pressure_class,
  CASE WHEN json_type(ts, '$.body_material') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.body_material') END AS body_material, CASE WHEN json_type(ts, '$.seat_material') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.seat_material') END AS seat_material, CASE WHEN json_type(ts, '$.connection_type') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.connection_type') END AS connection_type,
  CASE WHEN json_type(ts, '$.end_connection') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.end_connection') END AS end_connection, CASE WHEN json_type(ts, '$.body_style') IN ('OBJECT', 'ARRAY') THEN NULL ELSE json_extract_string(ts, '$.body_style') END AS body_style
FROM c WHERE json_type(ts) = 'OBJECT'
