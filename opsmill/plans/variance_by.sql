-- with: series_core
-- Population variance of node load across series per cluster and time.
SELECT cluster, make_timestamp(t) AS t,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE var_pop(value) END AS variance
FROM at5 WHERE metric = 'node_load1'
GROUP BY cluster, t
