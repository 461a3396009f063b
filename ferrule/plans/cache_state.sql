-- Live cache entries at the latest write time.
WITH a AS (SELECT max(written_at) AS t FROM cache_log),
r AS (
  SELECT c.*, row_number() OVER (PARTITION BY cache_key ORDER BY written_at DESC, (op = 'delete') DESC, value DESC NULLS LAST) AS k
  FROM cache_log c, a WHERE c.written_at <= a.t)
SELECT cache_key, value, written_at + to_seconds(COALESCE(ttl_s, 3600)) AS expires_at
FROM r, a WHERE k = 1 AND op = 'set' AND written_at + to_seconds(COALESCE(ttl_s, 3600)) > a.t
