-- The ten newest products.
SELECT CAST(row_number() OVER (ORDER BY extracted_at DESC NULLS FIRST, id DESC) AS INTEGER) AS position, id, source_url, extracted_at
FROM catalog_specs ORDER BY extracted_at DESC NULLS FIRST, id DESC LIMIT 10
