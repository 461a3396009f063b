-- Catalogue values and dictionary targets per facet, with the rows and terms that have them.
WITH cells AS (
  SELECT id, 'valve_type' AS facet, valve_type AS value FROM catalog_specs
  UNION SELECT id, 'material', body_material FROM catalog_specs
  UNION SELECT id, 'connection', end_connection_inlet FROM catalog_specs
  UNION SELECT id, 'connection', end_connection_outlet FROM catalog_specs
), stored AS (SELECT facet, value, count(*) AS n FROM cells WHERE value <> '' GROUP BY ALL),
mapped AS (SELECT facet, target AS value, count(DISTINCT term) AS n FROM facet_synonyms WHERE facet IN ('valve_type', 'material', 'connection') GROUP BY ALL)
SELECT facet, value, coalesce(s.n, 0) AS rows, coalesce(m.n, 0) AS terms,
  CASE WHEN m.n IS NULL THEN 'unmapped' WHEN s.n IS NULL THEN 'unused' ELSE 'covered' END AS status
FROM stored s FULL JOIN mapped m USING (facet, value)
