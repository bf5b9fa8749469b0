-- with: series_core
-- Sum, mean, min, max and count of container memory across series per namespace and time.
SELECT cluster, namespace, make_timestamp(t) AS t,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE sum(value) END AS sum_value,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE avg(value) END AS avg_value,
    coalesce(min(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS min_value,
    coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS max_value,
    count(*) AS series_count
FROM at5 WHERE metric = 'container_memory_working_set_bytes'
GROUP BY cluster, namespace, t
