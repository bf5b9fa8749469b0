-- with: series_core
-- Down targets per cluster, or one unlabelled zero at times with none down.
WITH x AS (
    SELECT cluster, t, CAST(count(*) AS DOUBLE) AS value FROM at5
    WHERE metric = 'up' AND value = 0 GROUP BY cluster, t
)
SELECT cluster, make_timestamp(t) AS t, value FROM x
UNION ALL
SELECT NULL, make_timestamp(t), 0.0 FROM grid WHERE t NOT IN (SELECT t FROM x)
