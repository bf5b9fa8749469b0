-- with: series_core
-- 1 at grid times when no API server target is up.
SELECT make_timestamp(t) AS t, 1.0 AS value FROM grid
WHERE t NOT IN (SELECT t FROM at5 WHERE metric = 'up' AND job = 'apiserver' AND value = 1)
