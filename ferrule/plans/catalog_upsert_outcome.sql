-- Per-document outcome counts when documents apply in (file_name, doc_index) order.
WITH d AS (
  SELECT *, COALESCE(regexp_replace(source_url, '^\s+|\s+$', '', 'g'), '') <> ''
    AND COALESCE(json_type(CASE WHEN json_valid(spec) THEN spec END) = 'OBJECT', FALSE) AS ok
  FROM spec_documents),
o AS (
  SELECT CASE WHEN NOT ok THEN 'error'
    WHEN source_url IN (SELECT source_url FROM catalog_specs) THEN 'updated'
    WHEN row_number() OVER (PARTITION BY source_url, ok ORDER BY file_name, doc_index) > 1 THEN 'updated'
    ELSE 'inserted' END AS outcome
  FROM d)
SELECT outcome, count(*) AS documents FROM o GROUP BY outcome
