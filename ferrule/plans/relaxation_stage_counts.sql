-- Products per relaxation stage and the stage the ladder chooses.
WITH sm AS ({search_matches}),
c AS (SELECT request_id, stage, max(groups) AS groups FROM sm GROUP BY request_id, stage),
r AS (SELECT request_id, NULLIF(material, '') IS NOT NULL AS ask_m, NULLIF(end_connection, '') IS NOT NULL AS ask_c FROM search_requests),
x AS (
  SELECT r.request_id, r.ask_m, r.ask_c,
    COALESCE((SELECT groups FROM c WHERE c.request_id = r.request_id AND stage = 0), 0) AS stage0,
    COALESCE((SELECT groups FROM c WHERE c.request_id = r.request_id AND stage = 1), 0) AS stage1,
    COALESCE((SELECT groups FROM c WHERE c.request_id = r.request_id AND stage = 2), 0) AS stage2
  FROM r)
SELECT request_id, CAST(stage0 AS BIGINT) AS stage0, CAST(stage1 AS BIGINT) AS stage1, CAST(stage2 AS BIGINT) AS stage2,
  CAST(CASE WHEN stage0 > 0 THEN 0 WHEN ask_c AND stage1 > 0 THEN 1 WHEN ask_m AND stage2 > 0 THEN 2 END AS INTEGER) AS chosen_stage
FROM x
