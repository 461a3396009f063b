-- Summary projection of the catalogue.
SELECT id, source_url, sku, valve_type, size_nominal, body_material, pressure_class, starting_price, extracted_at FROM catalog_specs
