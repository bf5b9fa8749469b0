-- with: series_core
-- Largest container memory series per namespace and time; NaN lowest; ties by pod, container.
SELECT cluster, namespace, make_timestamp(t) AS t, pod, container, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster, namespace, t
        ORDER BY CASE WHEN isnan(value) THEN 1 ELSE 0 END,
                 CASE WHEN isnan(value) THEN 0 ELSE value END DESC,
                 CAST(pod AS BLOB) NULLS FIRST, CAST(container AS BLOB) NULLS FIRST) AS rk
    FROM at5 WHERE metric = 'container_memory_working_set_bytes'
) WHERE rk = 1
