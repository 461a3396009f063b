-- How often each required field is reported missing per template.
WITH e AS (SELECT template_id, log_id, unnest(missing_required_fields) AS field FROM template_usage)
SELECT template_id, field, count(*) AS occurrences, count(DISTINCT log_id) AS log_rows FROM e GROUP BY template_id, field
