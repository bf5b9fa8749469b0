-- with: series_core
-- Node load divided by the per-time sum of allocatable CPU (NaN when there is none).
WITH s AS (
    SELECT t, sum(value) AS total FROM at5
    WHERE metric = 'kube_node_status_allocatable' AND resource = 'cpu' GROUP BY t
)
SELECT l.instance, make_timestamp(l.t) AS t,
    CASE WHEN s.total IS NULL OR isnan(s.total) THEN 'NaN'::DOUBLE
         WHEN s.total <> 0 THEN l.value / s.total
         WHEN isnan(l.value) OR l.value = 0 THEN 'NaN'::DOUBLE
         WHEN l.value > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS load_per_cpu
FROM at5 l LEFT JOIN s ON s.t = l.t
WHERE l.metric = 'node_load1'
