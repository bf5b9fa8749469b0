-- with: series_core
-- Requests of pending or running pods per namespace, resource and time.
SELECT cluster, namespace, resource, make_timestamp(t) AS t, sum(value) AS requested
FROM at5 r
WHERE metric = 'kube_pod_container_resource_requests' AND resource IN ('cpu', 'memory')
  AND EXISTS (SELECT 1 FROM at5 p WHERE p.metric = 'kube_pod_status_phase'
              AND p.phase IN ('Pending', 'Running') AND p.value = 1
              AND p.cluster IS NOT DISTINCT FROM r.cluster AND p.namespace IS NOT DISTINCT FROM r.namespace
              AND p.pod IS NOT DISTINCT FROM r.pod AND p.t = r.t)
GROUP BY cluster, namespace, resource, t
