-- Brute-force search matches for every request and relaxation stage:
-- (request_id, stage, k, id, gk, rank, groups) after the one-product-per-spec-sheet rule.
WITH d AS (SELECT DISTINCT facet, term, target, ordinal FROM facet_synonyms),
dl AS (SELECT facet, term, list(target ORDER BY ordinal) AS targets FROM d GROUP BY facet, term),
r0 AS (
  SELECT request_id,
    CASE WHEN max_results IS NULL OR max_results <= 0 THEN 100 ELSE LEAST(max_results, 1000) END AS k,
    NULLIF(valve_type, '') AS vt, NULLIF(size, '') AS sz, NULLIF(material, '') AS mt,
    NULLIF(pressure_class, '') AS pc, NULLIF(end_connection, '') AS ec
  FROM search_requests),
r AS (
  SELECT request_id, k, 0 AS stage, vt, sz, mt, pc, ec FROM r0
  UNION ALL SELECT request_id, k, 1, vt, sz, mt, pc, NULL FROM r0
  UNION ALL SELECT request_id, k, 2, vt, sz, NULL, pc, ec FROM r0),
r1 AS (
  SELECT r.*, COALESCE(ab.targets[1], r.vt) AS t,
    replace(replace(regexp_replace(r.sz, '^\s+|\s+$', '', 'g'), '"', ''), '''', '') AS s
  FROM r LEFT JOIN dl ab ON ab.facet = 'abbrev' AND ab.term = lower(regexp_replace(r.vt, '^\s+|\s+$', '', 'g'))),
r2 AS (
  SELECT r1.*, tt.targets AS tt, COALESCE(sn.targets[1], r1.s) AS n,
    COALESCE(mm.targets, [r1.mt]) AS mv, COALESCE(cc.targets, [r1.ec]) AS cv
  FROM r1
  LEFT JOIN dl tt ON tt.facet = 'valve_type' AND tt.term = lower(regexp_replace(r1.t, '^\s+|\s+$', '', 'g'))
  LEFT JOIN dl sn ON sn.facet = 'size' AND sn.term = lower(regexp_replace(r1.s, '^\s+|\s+$', '', 'g'))
  LEFT JOIN dl mm ON mm.facet = 'material' AND mm.term = lower(regexp_replace(r1.mt, '^\s+|\s+$', '', 'g'))
  LEFT JOIN dl cc ON cc.facet = 'connection' AND cc.term = lower(regexp_replace(r1.ec, '^\s+|\s+$', '', 'g'))),
m AS (
  SELECT r2.request_id, r2.stage, r2.k, c.id, COALESCE(c.spec_sheet_url, c.source_url) AS gk, c.extracted_at
  FROM r2 JOIN catalog_specs c ON
    COALESCE((r2.vt IS NULL OR (CASE WHEN r2.tt IS NOT NULL THEN list_contains(r2.tt, c.valve_type)
                                     ELSE c.valve_type ILIKE r2.t || '%' END))
    AND (r2.sz IS NULL OR c.size_nominal IN (r2.s, r2.n, '"' || r2.s || '"', '"' || r2.n || '"', r2.s || '"', r2.n || '"')
         OR c.size_nominal ILIKE '%' || r2.s || '%')
    AND (r2.mt IS NULL OR list_contains(r2.mv, c.body_material))
    AND (r2.pc IS NULL OR c.pressure_class = r2.pc OR c.pressure_class IS NULL)
    AND (r2.ec IS NULL OR list_contains(r2.cv, c.end_connection_inlet) OR list_contains(r2.cv, c.end_connection_outlet)), FALSE)),
dd AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, stage, gk ORDER BY extracted_at DESC NULLS FIRST, id DESC) AS g
  FROM m),
rk AS (
  SELECT request_id, stage, k, id, gk,
    row_number() OVER (PARTITION BY request_id, stage ORDER BY extracted_at DESC NULLS FIRST, id DESC) AS rank,
    count(*) OVER (PARTITION BY request_id, stage) AS groups
  FROM dd WHERE g = 1)
SELECT * FROM rk
