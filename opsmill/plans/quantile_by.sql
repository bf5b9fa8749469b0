-- with: series_core
-- 90th percentile of node load across series per cluster and time, NaN ranked smallest.
WITH ranked AS (
    SELECT cluster, t, value,
        row_number() OVER (PARTITION BY cluster, t ORDER BY CASE WHEN isnan(value) THEN 0 ELSE 1 END, value) - 1 AS pos,
        count(*) OVER (PARTITION BY cluster, t) AS n
    FROM at5 WHERE metric = 'node_load1'
),
bounds AS (
    SELECT cluster, t, 0.9 * (n - 1) AS r, floor(0.9 * (n - 1)) AS lo, ceil(0.9 * (n - 1)) AS hi
    FROM ranked GROUP BY cluster, t, n
)
SELECT b.cluster, make_timestamp(b.t) AS t,
    CASE WHEN isnan(l.value) OR isnan(h.value) THEN 'NaN'::DOUBLE
         ELSE l.value + (h.value - l.value) * (b.r - b.lo) END AS quantile
FROM bounds b
JOIN ranked l ON l.cluster IS NOT DISTINCT FROM b.cluster AND l.t = b.t AND l.pos = b.lo
JOIN ranked h ON h.cluster IS NOT DISTINCT FROM b.cluster AND h.t = b.t AND h.pos = b.hi
