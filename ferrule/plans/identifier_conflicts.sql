-- Every request with two or more identifiers against every product, one by one.
WITH asked AS (
  SELECT probe_id, nullif(id, 0) AS i, nullif(sku, '') AS s, nullif(source_url, '') AS u FROM identifier_probes
), tested AS (
  SELECT probe_id, i, s, u, count(*) FILTER (c.id = i) AS ni, count(*) FILTER (c.sku = s) AS ns, count(*) FILTER (c.source_url = u) AS nu,
    count(*) FILTER ((i IS NULL OR c.id = i) AND (s IS NULL OR c.sku = s) AND (u IS NULL OR c.source_url = u)) AS common_matches
  FROM asked, catalog_specs c WHERE (i IS NOT NULL)::int + (s IS NOT NULL)::int + (u IS NOT NULL)::int > 1 GROUP BY ALL
)
SELECT probe_id, CASE WHEN i IS NOT NULL THEN 'id' ELSE 'sku' END AS used, CASE WHEN i IS NOT NULL THEN ni ELSE ns END AS used_matches, common_matches,
  CASE WHEN common_matches > 0 THEN 'agree' WHEN (i IS NOT NULL AND ni = 0) OR (s IS NOT NULL AND ns = 0) OR (u IS NOT NULL AND nu = 0) THEN 'unknown' ELSE 'conflict' END AS status
FROM tested
