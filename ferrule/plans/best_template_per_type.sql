-- Best active template per requested component type.
WITH ty AS (SELECT DISTINCT lower(regexp_replace(valve_type, '^\s+|\s+$', '', 'g')) AS requested_type FROM search_requests
            WHERE lower(regexp_replace(valve_type, '^\s+|\s+$', '', 'g')) <> ''),
f AS (
  SELECT ty.requested_type, t.template_id,
    row_number() OVER (PARTITION BY ty.requested_type ORDER BY t.success_rate DESC NULLS LAST, t.usage_count DESC,
      t.last_used_at DESC NULLS LAST, t.template_id) AS r
  FROM ty JOIN extraction_templates t ON t.is_active
    AND (lower(t.component_type) ILIKE '%' || ty.requested_type || '%' OR ty.requested_type ILIKE '%' || lower(t.component_type) || '%'))
SELECT requested_type, template_id FROM f WHERE r = 1
