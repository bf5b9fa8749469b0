-- with: series_core
-- Container memory of pods with a Running phase series at the same time.
SELECT namespace, pod, container, make_timestamp(t) AS t, value
FROM at5 l
WHERE metric = 'container_memory_working_set_bytes'
  AND EXISTS (SELECT 1 FROM at5 r WHERE r.metric = 'kube_pod_status_phase' AND r.phase = 'Running'
              AND r.namespace IS NOT DISTINCT FROM l.namespace AND r.pod IS NOT DISTINCT FROM l.pod
              AND r.t = l.t)
