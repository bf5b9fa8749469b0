-- with: series_core
-- Container CPU rate summed per workload via pod -> replica set -> deployment owners.
WITH owner AS (
    SELECT namespace, pod, t, min(owner_name) AS replicaset FROM at5
    WHERE metric = 'kube_pod_owner' AND owner_kind = 'ReplicaSet' GROUP BY namespace, pod, t
), rs AS (
    SELECT namespace, replicaset, t, min(owner_name) AS workload FROM at5
    WHERE metric = 'kube_replicaset_owner' AND owner_kind = 'Deployment'
    GROUP BY namespace, replicaset, t
)
SELECT c.cluster, c.namespace, rs.workload, make_timestamp(c.t) AS t, sum(c.rate) AS cpu
FROM rate5 c
JOIN owner o ON o.namespace = c.namespace AND o.pod = c.pod AND o.t = c.t
JOIN rs ON rs.namespace = c.namespace AND rs.replicaset = o.replicaset AND rs.t = c.t
WHERE c.metric = 'container_cpu_usage_seconds_total'
GROUP BY c.cluster, c.namespace, rs.workload, c.t
