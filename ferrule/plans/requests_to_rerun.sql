-- Requests that find other spec sheets in the merged catalogue than in the stored one.
WITH merged AS ({catalog_upsert}),
b AS ({search_matches}),
a AS (WITH catalog_specs AS (SELECT * FROM merged) SELECT * FROM ({search_matches})),
m AS (SELECT 'before' AS side, request_id, stage, gk FROM b UNION ALL SELECT 'after', request_id, stage, gk FROM a),
q AS (SELECT request_id, COALESCE(material, '') <> '' AS ask_m, COALESCE(end_connection, '') <> '' AS ask_c FROM search_requests),
c AS (
  SELECT side, m.request_id, min(stage) AS stage FROM m JOIN q ON q.request_id = m.request_id
  WHERE stage = 0 OR (stage = 1 AND ask_c) OR (stage = 2 AND ask_m) GROUP BY side, m.request_id),
s AS (SELECT m.* FROM m JOIN c ON c.side = m.side AND c.request_id = m.request_id AND c.stage = m.stage),
g AS (
  SELECT request_id, gk, max(stage) FILTER (WHERE side = 'before') AS sb, max(stage) FILTER (WHERE side = 'after') AS sa FROM s GROUP BY request_id, gk)
SELECT request_id, CAST(max(sb) AS INTEGER) AS stage_before, CAST(max(sa) AS INTEGER) AS stage_after, count(sb) AS found_before, count(sa) AS found_after,
  count(*) FILTER (WHERE sb IS NULL) AS gained, count(*) FILTER (WHERE sa IS NULL) AS lost
FROM g GROUP BY request_id
HAVING max(sb) IS DISTINCT FROM max(sa) OR count(sb) < count(*) OR count(sa) < count(*)
