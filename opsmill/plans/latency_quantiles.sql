-- with: series_core
-- Median, 90th and 99th percentile latency per (cluster, verb) from summed bucket rates,
-- with the same bucket rule as histogram_quantile.
WITH b AS (
    SELECT cluster, verb, t,
        CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
        sum(rate) AS c
    FROM rate5 WHERE metric = 'apiserver_request_duration_seconds_bucket'
      AND (le = '+Inf' OR TRY_CAST(le AS DOUBLE) IS NOT NULL)
    GROUP BY ALL
),
m AS (
    SELECT *,
        max(c) OVER (PARTITION BY cluster, verb, t ORDER BY bound, c
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mc,
        row_number() OVER (PARTITION BY cluster, verb, t ORDER BY bound, c) AS pos
    FROM b
),
p AS (
    SELECT *,
        lag(bound) OVER (PARTITION BY cluster, verb, t ORDER BY pos) AS pb,
        lag(mc) OVER (PARTITION BY cluster, verb, t ORDER BY pos) AS pc,
        count(*) OVER (PARTITION BY cluster, verb, t) AS nb,
        last_value(bound) OVER (PARTITION BY cluster, verb, t ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top,
        last_value(mc) OVER (PARTITION BY cluster, verb, t ORDER BY pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total,
        max(bound) FILTER (WHERE bound < 'Infinity'::DOUBLE)
            OVER (PARTITION BY cluster, verb, t) AS top_finite
    FROM m
),
qs AS (SELECT unnest([0.5, 0.9, 0.99]) AS q),
hit AS (
    SELECT cluster, verb, t, q, any_value(nb) AS nb, any_value(top) AS top,
        any_value(total) AS total, any_value(top_finite) AS top_finite,
        min(pos) FILTER (WHERE mc >= q * total) AS qpos
    FROM p JOIN qs ON true GROUP BY cluster, verb, t, q
),
v AS (
    SELECT h.cluster, h.verb, h.t, h.q,
        CASE WHEN h.nb < 2 OR h.top <> 'Infinity'::DOUBLE OR h.total = 0 OR isnan(h.total)
                  OR h.qpos IS NULL THEN 'NaN'::DOUBLE
             WHEN p.bound = 'Infinity'::DOUBLE THEN h.top_finite
             WHEN h.qpos = 1 AND p.bound <= 0 THEN p.bound
             ELSE coalesce(p.pb, 0) + (p.bound - coalesce(p.pb, 0))
                  * (h.q * h.total - coalesce(p.pc, 0)) / (p.mc - coalesce(p.pc, 0)) END AS value
    FROM hit h LEFT JOIN p ON p.cluster IS NOT DISTINCT FROM h.cluster
        AND p.verb IS NOT DISTINCT FROM h.verb AND p.t = h.t AND p.pos = h.qpos
)
SELECT cluster, verb, make_timestamp(t) AS t,
    any_value(value) FILTER (WHERE q = 0.5) AS p50,
    any_value(value) FILTER (WHERE q = 0.9) AS p90,
    any_value(value) FILTER (WHERE q = 0.99) AS p99
FROM v GROUP BY cluster, verb, t
