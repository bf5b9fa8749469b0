-- with: series_core
-- Busy processor time per node and cluster; rules in a circle record nothing.
WITH busy AS (
    SELECT * FROM rate5 WHERE metric = 'node_cpu_seconds_total' AND coalesce(mode, '') NOT IN ('idle', 'iowait', 'steal')
),
cores AS (
    SELECT cluster, job, instance, namespace, pod, container, node, service, verb, code, scope, resource, le, cpu, device,
        mountpoint, persistentvolumeclaim, owner_kind, owner_name, replicaset, deployment, phase, version, t, sum(rate) AS busy
    FROM busy GROUP BY ALL
),
nodes AS (SELECT cluster, node, t, avg(busy) AS value FROM cores GROUP BY ALL),
total AS (SELECT t, sum(rate) AS value FROM busy GROUP BY t),
cpus AS (
    SELECT t, count(*) AS n
    FROM (SELECT DISTINCT t, instance, cpu FROM at5 WHERE metric = 'node_cpu_seconds_total') GROUP BY t
)
SELECT 'node:node_cpu_utilization:ratio_rate5m' AS metric, cluster, node, make_timestamp(t) AS t, value FROM nodes
UNION ALL
SELECT 'cluster:node_cpu:ratio_rate5m', cluster, NULL, make_timestamp(t), avg(value) FROM nodes GROUP BY cluster, t
UNION ALL
SELECT 'cluster:node_cpu:sum_rate5m', NULL, NULL, make_timestamp(t), value FROM total
UNION ALL
SELECT 'cluster:node_cpu:ratio', NULL, NULL, make_timestamp(t), value / n FROM total JOIN cpus USING (t)
