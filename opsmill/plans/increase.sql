-- with: series_core
-- Five-minute counter growth of container CPU per series.
SELECT cluster, namespace, pod, container, node, instance, make_timestamp(t) AS t, increase
FROM rate5 WHERE metric = 'container_cpu_usage_seconds_total'
