-- URLs whose latest ledger row (ties: processed wins) is a failure, with attempts and last error.
WITH r AS (SELECT DISTINCT * FROM crawl_ledger),
d AS (SELECT url, status, error,
  row_number() OVER (PARTITION BY url ORDER BY recorded_at DESC, (status = 'processed') DESC, error DESC NULLS LAST) AS k FROM r),
a AS (SELECT url, count(DISTINCT attempt) AS attempts FROM r GROUP BY url)
SELECT d.url, a.attempts, d.error AS last_error FROM d JOIN a USING (url) WHERE d.k = 1 AND d.status = 'failed'
