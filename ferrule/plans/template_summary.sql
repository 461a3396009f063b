-- Usage statistics per template, templates without runs included.
WITH s AS (
  SELECT template_id, count(*) AS runs, count(*) FILTER (WHERE extraction_success) AS successes,
    count(*) FILTER (WHERE NOT extraction_success) AS failures, avg(extraction_time_ms) AS avg_time_ms, max(used_at) AS last_used_at
  FROM template_usage GROUP BY template_id)
SELECT t.template_id, t.component_type, t.is_active, COALESCE(s.runs, 0) AS runs, COALESCE(s.successes, 0) AS successes,
  COALESCE(s.failures, 0) AS failures, CASE WHEN s.runs > 0 THEN s.successes / s.runs END AS success_rate,
  CAST(s.avg_time_ms AS DOUBLE) AS avg_time_ms, s.last_used_at
FROM extraction_templates t LEFT JOIN s ON s.template_id = t.template_id
