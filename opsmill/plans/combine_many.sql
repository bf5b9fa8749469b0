-- with: series_core
-- Container CPU rate times the pod owner value, with the owner name carried from the owner series.
-- Two owner series sharing (namespace, pod) at a time make the query fail.
WITH owners AS (
    SELECT *, count(*) OVER (PARTITION BY namespace, pod, t) AS dup
    FROM at5 WHERE metric = 'kube_pod_owner'
)
SELECT c.namespace, c.pod, c.container, o.owner_name, make_timestamp(c.t) AS t,
    CASE WHEN o.dup > 1 THEN error('duplicate series on the one side')
         ELSE c.rate * o.value END AS value
FROM rate5 c JOIN owners o
    ON o.namespace IS NOT DISTINCT FROM c.namespace AND o.pod IS NOT DISTINCT FROM c.pod AND o.t = c.t
WHERE c.metric = 'container_cpu_usage_seconds_total'
