-- Active valve templates, most used first.
SELECT CAST(row_number() OVER (ORDER BY usage_count DESC, success_rate DESC NULLS LAST, template_id) AS INTEGER) AS position,
  template_id, usage_count, success_rate
FROM extraction_templates WHERE category = 'valve' AND contains(lower(component_type), 'valve') AND is_active
