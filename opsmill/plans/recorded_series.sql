-- with: series_core
-- Two recording rules evaluated into one long table.
SELECT 'namespace:container_cpu_usage_seconds_total:sum_rate' AS metric, cluster, namespace,
    make_timestamp(t) AS t, sum(rate) AS value
FROM rate5 WHERE metric = 'container_cpu_usage_seconds_total' GROUP BY cluster, namespace, t
UNION ALL
SELECT 'namespace:container_memory_working_set_bytes:sum', cluster, namespace,
    make_timestamp(t), sum(value)
FROM at5 WHERE metric = 'container_memory_working_set_bytes' GROUP BY cluster, namespace, t
