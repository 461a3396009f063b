-- Values of the products that each typed term was matched to.
WITH r AS (
  SELECT * FROM search_requests WHERE row_index IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id, row_index ORDER BY submitted_at DESC, request_id DESC) = 1),
c AS (SELECT job_id, op, row_index, seq, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS j FROM result_changes),
w AS (
  SELECT job_id, row_index, seq, 0 AS pos, j AS e FROM c WHERE op = 'put_one' AND json_type(j) = 'OBJECT'
  UNION ALL
  SELECT job_id, TRY_CAST(e ->> '$.rowIndex' AS INTEGER), seq, pos, e
  FROM (SELECT job_id, seq, unnest(json_extract(j, '$.results[*]')) AS e, generate_subscripts(json_extract(j, '$.results[*]'), 1) AS pos FROM c WHERE op = 'put_all')),
a AS (SELECT * FROM w WHERE row_index IS NOT NULL QUALIFY row_number() OVER (PARTITION BY job_id, row_index ORDER BY seq DESC, pos DESC) = 1),
s AS (
  SELECT r.*, p.valve_type AS v, p.body_material AS m, p.end_connection_inlet AS i, p.end_connection_outlet AS o
  FROM r JOIN a ON a.job_id = r.job_id AND a.row_index = r.row_index JOIN catalog_specs p ON p.id = TRY_CAST(a.e ->> '$.productId' AS BIGINT)
  WHERE COALESCE(TRY_CAST(a.e ->> '$.matched' AS BOOLEAN), FALSE) OR (a.e ->> '$.bestMatch') IS NOT NULL),
f AS (
  SELECT request_id, 'valve_type' AS facet, valve_type AS typed, [v] AS targets FROM s
  UNION ALL SELECT request_id, 'material', material, [m] FROM s
  UNION ALL SELECT request_id, 'connection', end_connection, [i, o] FROM s),
t AS (SELECT request_id, facet, lower(regexp_replace(typed, '^\s+|\s+$', '', 'g')) AS term, targets FROM f),
n AS (SELECT facet, term, count(*) AS total FROM t WHERE term <> '' GROUP BY facet, term),
g AS (
  SELECT facet, term, target, count(DISTINCT request_id) AS requests
  FROM (SELECT request_id, facet, term, unnest(targets) AS target FROM t WHERE term <> '') WHERE target <> '' GROUP BY facet, term, target)
SELECT g.facet, g.term, g.target, requests, requests / total AS share,
  EXISTS (SELECT 1 FROM facet_synonyms x WHERE x.facet = g.facet AND x.term = g.term AND x.target = g.target) AS known
FROM g JOIN n ON n.facet = g.facet AND n.term = g.term
