-- Live cache keys under each literal prefix.
WITH s AS ({cache_state}),
p AS (SELECT * FROM (VALUES ('cache_'), ('search:')) AS v(prefix))
SELECT p.prefix, s.cache_key FROM s JOIN p ON starts_with(s.cache_key, p.prefix)
