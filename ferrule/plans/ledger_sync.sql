-- Processed URL set before (ledger) and after (catalogue) with the change per URL.
WITH b AS (SELECT DISTINCT url FROM crawl_ledger WHERE status = 'processed'),
a AS (SELECT DISTINCT source_url AS url FROM catalog_specs)
SELECT COALESCE(b.url, a.url) AS url, b.url IS NOT NULL AS in_before, a.url IS NOT NULL AS in_after,
  CASE WHEN b.url IS NOT NULL AND a.url IS NOT NULL THEN 'kept' WHEN a.url IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM b FULL JOIN a ON b.url = a.url
