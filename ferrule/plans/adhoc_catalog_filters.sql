-- The documented ad-hoc catalogue queries as tagged id sets.
SELECT 'by_type' AS query, id FROM catalog_specs WHERE valve_type = 'Ball Valve'
UNION ALL SELECT 'size_material', id FROM catalog_specs WHERE size_nominal = '1/2' AND body_material = 'Brass'
UNION ALL SELECT 'class_800', id FROM catalog_specs WHERE pressure_class = '800'
UNION ALL SELECT 'price_range', id FROM catalog_specs WHERE starting_price BETWEEN CAST(100 AS DECIMAL(10,2)) AND CAST(500 AS DECIMAL(10,2))
UNION ALL SELECT 'json_type', id FROM catalog_specs
  WHERE CASE WHEN json_valid(spec) THEN json_extract_string(spec, '$.valveType') END = 'Gate Valve'
