-- Catalogue rows shaped as search responses.
SELECT id, source_url AS sourceUrl, spec_sheet_url AS specSheetUrl, sku, valve_type AS valveType, size_nominal AS size,
  body_material AS material, pressure_class AS pressureClass,
  COALESCE(NULLIF(end_connection_inlet, ''), end_connection_outlet) AS endConnection,
  NULLIF(CAST(starting_price AS DOUBLE), 0) AS price, NULLIF(CAST(msrp AS DOUBLE), 0) AS msrp
FROM catalog_specs
