-- with: series_core
-- 90th percentile latency per (instance, verb, scope, resource) from bucket rates:
-- buckets sorted by numeric bound, counts made non-decreasing, first bucket reaching q * total.
WITH b AS (
    SELECT instance, verb, scope, resource, t,
        CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE TRY_CAST(le AS DOUBLE) END AS bound,
        sum(rate) AS c
    FROM rate5 WHERE metric = 'apiserver_request_duration_seconds_bucket'
      AND (le = '+Inf' OR TRY_CAST(le AS DOUBLE) IS NOT NULL)
    GROUP BY ALL
),
m AS (
    SELECT *,
        max(c) OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY bound, c
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mc,
        row_number() OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY bound, c) AS pos
    FROM b
),
p AS (
    SELECT *,
        lag(bound) OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY pos) AS pb,
        lag(mc) OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY pos) AS pc,
        count(*) OVER (PARTITION BY instance, verb, scope, resource, t) AS nb,
        last_value(bound) OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY pos
                                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS top,
        last_value(mc) OVER (PARTITION BY instance, verb, scope, resource, t ORDER BY pos
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS total,
        max(bound) FILTER (WHERE bound < 'Infinity'::DOUBLE)
            OVER (PARTITION BY instance, verb, scope, resource, t) AS top_finite
    FROM m
),
hit AS (
    SELECT instance, verb, scope, resource, t, any_value(nb) AS nb, any_value(top) AS top,
        any_value(total) AS total, any_value(top_finite) AS top_finite,
        min(pos) FILTER (WHERE mc >= 0.9 * total) AS qpos
    FROM p GROUP BY instance, verb, scope, resource, t
)
SELECT h.instance, h.verb, h.scope, h.resource, make_timestamp(h.t) AS t,
    CASE WHEN h.nb < 2 OR h.top <> 'Infinity'::DOUBLE OR h.total = 0 OR isnan(h.total)
              OR h.qpos IS NULL THEN 'NaN'::DOUBLE
         WHEN p.bound = 'Infinity'::DOUBLE THEN h.top_finite
         WHEN h.qpos = 1 AND p.bound <= 0 THEN p.bound
         ELSE coalesce(p.pb, 0) + (p.bound - coalesce(p.pb, 0))
              * (0.9 * h.total - coalesce(p.pc, 0)) / (p.mc - coalesce(p.pc, 0)) END AS quantile
FROM hit h LEFT JOIN p ON p.instance IS NOT DISTINCT FROM h.instance
    AND p.verb IS NOT DISTINCT FROM h.verb AND p.scope IS NOT DISTINCT FROM h.scope
    AND p.resource IS NOT DISTINCT FROM h.resource AND p.t = h.t AND p.pos = h.qpos
