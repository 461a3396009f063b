-- Catalogue rows reached by each learned term before and after it replaces the built-in targets.
WITH l AS (SELECT DISTINCT facet, term, target FROM learned_synonyms WHERE facet IN ('valve_type', 'material', 'connection')),
b AS (SELECT DISTINCT facet, term, target FROM facet_synonyms),
t AS (SELECT DISTINCT facet, term, EXISTS (FROM b WHERE b.facet = l.facet AND b.term = l.term) AS built_in FROM l),
c AS (
  SELECT id, 'valve_type' AS facet, valve_type AS v1, NULL AS v2 FROM catalog_specs
  UNION ALL SELECT id, 'material', body_material, NULL FROM catalog_specs
  UNION ALL SELECT id, 'connection', end_connection_inlet, end_connection_outlet FROM catalog_specs),
x AS (
  SELECT t.facet, t.term, t.built_in, c.id,
    EXISTS (FROM l WHERE l.facet = t.facet AND l.term = t.term AND (l.target = c.v1 OR l.target = c.v2)) AS a,
    COALESCE(CASE WHEN t.built_in THEN EXISTS (FROM b WHERE b.facet = t.facet AND b.term = t.term AND (b.target = c.v1 OR b.target = c.v2))
         WHEN t.facet = 'valve_type' THEN c.v1 ILIKE t.term || '%'
         ELSE COALESCE(c.v1 = t.term, FALSE) OR COALESCE(c.v2 = t.term, FALSE) END, FALSE) AS o
  FROM t JOIN c ON c.facet = t.facet),
r AS (
  SELECT 'valve_type' AS facet, valve_type AS v FROM search_requests
  UNION ALL SELECT 'material', material FROM search_requests
  UNION ALL SELECT 'connection', end_connection FROM search_requests)
SELECT facet, term, built_in, count(*) FILTER (o) AS before, count(*) FILTER (a) AS after,
  count(*) FILTER (a AND NOT o) AS gained, count(*) FILTER (o AND NOT a) AS lost,
  (SELECT count(*) FROM r WHERE r.facet = x.facet AND lower(regexp_replace(r.v, '^\s+|\s+$', '', 'g')) = x.term) AS requests
FROM x GROUP BY facet, term, built_in
