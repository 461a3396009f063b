-- One product per spec sheet (else page): newest extraction, NULL first, then highest id.
SELECT group_key, id FROM (
  SELECT COALESCE(spec_sheet_url, source_url) AS group_key, id,
    row_number() OVER (PARTITION BY COALESCE(spec_sheet_url, source_url) ORDER BY extracted_at DESC NULLS FIRST, id DESC) AS r
  FROM catalog_specs) WHERE r = 1
