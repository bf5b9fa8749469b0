-- with: series_core
-- Ten-minute trailing mean, min, max (NaN ignored unless all NaN) and last value of node load.
WITH w AS (
    SELECT s.*, g.t FROM samples s JOIN grid g ON s.tsu > g.t - 600000000 AND s.tsu <= g.t
    WHERE s.metric = 'node_load1'
)
SELECT instance, make_timestamp(t) AS t,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE avg(value) END AS avg_value,
    coalesce(min(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS min_value,
    coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS max_value,
    arg_max(value, tsu) AS last_value
FROM w GROUP BY sk, instance, t
