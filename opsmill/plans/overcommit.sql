-- with: series_core
-- CPU requested beyond what a cluster gives after losing its largest node.
WITH a AS (
    SELECT cluster, t, sum(value) AS allocatable,
        coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS largest
    FROM at5 WHERE metric = 'kube_node_status_allocatable' AND resource = 'cpu' GROUP BY cluster, t
), r AS (
    SELECT cluster, t, sum(value) AS requested FROM at5
    WHERE metric = 'kube_pod_container_resource_requests' AND resource = 'cpu' GROUP BY cluster, t
)
SELECT a.cluster, make_timestamp(a.t) AS t, coalesce(r.requested, 0) AS requested,
    allocatable - largest AS spare,
    coalesce(coalesce(r.requested, 0) - (allocatable - largest) > 0
             AND allocatable - largest > 0
             AND NOT isnan(coalesce(r.requested, 0) - (allocatable - largest))
             AND NOT isnan(allocatable - largest), false) AS overcommitted
FROM a LEFT JOIN r ON r.cluster IS NOT DISTINCT FROM a.cluster AND r.t = a.t
