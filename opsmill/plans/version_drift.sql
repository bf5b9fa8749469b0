-- with: series_core
-- Distinct API server versions per cluster and time.
SELECT cluster, make_timestamp(t) AS t, count(DISTINCT version) AS versions,
    count(DISTINCT version) > 1 AS drift
FROM at5 WHERE metric = 'kubernetes_build_info' AND job = 'apiserver'
GROUP BY cluster, t
