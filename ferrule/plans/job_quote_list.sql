-- One product per row of every batch job, from the catalogue, else from the component tables.
WITH r AS (
  SELECT job_id, request_id, row_index FROM search_requests
  QUALIFY row_index IS NULL OR row_number() OVER (PARTITION BY job_id, row_index ORDER BY submitted_at DESC, request_id DESC) = 1),
c AS (SELECT s.request_id, s.id, NULLIF(CAST(p.starting_price AS DOUBLE), 0) AS price FROM ({relaxed_search}) s JOIN catalog_specs p ON p.id = s.id WHERE s.rank = 1),
k AS (
  SELECT b.request_id, b.source_table, b.id, m.price
  FROM ({best_match_per_request}) b JOIN ({component_metadata}) m ON m.source_table = b.source_table AND m.id = b.id)
SELECT r.job_id, CAST(row_number() OVER (PARTITION BY r.job_id ORDER BY COALESCE(r.row_index, 999999), r.request_id) AS INTEGER) AS position,
  r.request_id, r.row_index, CASE WHEN c.id IS NOT NULL THEN 'catalogue' WHEN k.id IS NOT NULL THEN 'components' ELSE 'none' END AS source,
  CASE WHEN c.id IS NULL THEN k.source_table END AS source_table, COALESCE(c.id, k.id) AS id, CASE WHEN c.id IS NULL THEN k.price ELSE c.price END AS price
FROM r LEFT JOIN c ON c.request_id = r.request_id LEFT JOIN k ON k.request_id = r.request_id
