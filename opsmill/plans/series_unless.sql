-- with: series_core
-- Pod info series without container memory for the same pod at the same time.
SELECT namespace, pod, node, make_timestamp(t) AS t, value
FROM at5 l
WHERE metric = 'kube_pod_info'
  AND NOT EXISTS (SELECT 1 FROM at5 r WHERE r.metric = 'container_memory_working_set_bytes'
              AND r.namespace IS NOT DISTINCT FROM l.namespace AND r.pod IS NOT DISTINCT FROM l.pod
              AND r.t = l.t)
