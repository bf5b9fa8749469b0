-- with: series_core
-- API request counter growth in tumbling five-minute windows per series.
WITH w AS (
    SELECT *, tsu - tsu % 300000000 AS ws,
        lag(value) OVER (PARTITION BY sk, tsu - tsu % 300000000 ORDER BY tsu) AS prev
    FROM samples WHERE metric = 'apiserver_request_total'
)
SELECT instance, verb, scope, resource, code, make_timestamp(ws) AS window_start,
    count(*) AS samples, arg_max(value, tsu) AS last_value,
    sum(CASE WHEN prev IS NULL THEN 0
             WHEN isnan(value) OR isnan(prev) THEN 'NaN'::DOUBLE
             WHEN value < prev THEN value ELSE value - prev END) AS growth
FROM w GROUP BY sk, instance, verb, scope, resource, code, ws
