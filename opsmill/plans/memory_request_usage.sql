-- with: series_core
-- Memory used against requested per namespace and time, with a usage band.
WITH u AS (
    SELECT cluster, namespace, t, sum(value) AS used FROM at5
    WHERE metric = 'container_memory_working_set_bytes' GROUP BY cluster, namespace, t
), r AS (
    SELECT cluster, namespace, t, sum(value) AS requested FROM at5
    WHERE metric = 'kube_pod_container_resource_requests' AND resource = 'memory'
    GROUP BY cluster, namespace, t
), j AS (
    SELECT u.cluster, u.namespace, u.t, used, requested,
        CASE WHEN requested <> 0 THEN used / requested
             WHEN isnan(used) OR used = 0 THEN 'NaN'::DOUBLE
             WHEN used > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS share
    FROM u JOIN r ON u.cluster IS NOT DISTINCT FROM r.cluster
        AND u.namespace IS NOT DISTINCT FROM r.namespace AND u.t = r.t
)
SELECT cluster, namespace, make_timestamp(t) AS t, used, requested, share,
    CASE WHEN isnan(share) THEN NULL WHEN share < 0.8 THEN 'ok' WHEN share < 1 THEN 'high'
         ELSE 'over' END AS band
FROM j
