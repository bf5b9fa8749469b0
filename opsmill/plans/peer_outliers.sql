-- with: series_core
-- Node load more than 30% away from its cluster's mean at the same time.
WITH m AS (
    SELECT cluster, t, CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE avg(value) END AS group_mean
    FROM at5 WHERE metric = 'node_load1' GROUP BY cluster, t
)
SELECT v.instance, make_timestamp(v.t) AS t, v.value, m.group_mean,
    coalesce(NOT isnan(v.value) AND NOT isnan(m.group_mean)
             AND abs(v.value - m.group_mean) > 0.3 * m.group_mean, false) AS outlier
FROM at5 v JOIN m ON m.cluster IS NOT DISTINCT FROM v.cluster AND m.t = v.t
WHERE v.metric = 'node_load1'
