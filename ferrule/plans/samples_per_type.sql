-- Three newest products per valve type.
SELECT valve_type, CAST(sample AS INTEGER) AS sample, id FROM (
  SELECT valve_type, id, row_number() OVER (PARTITION BY valve_type ORDER BY extracted_at DESC NULLS FIRST, id DESC) AS sample
  FROM catalog_specs WHERE valve_type IS NOT NULL) WHERE sample <= 3
