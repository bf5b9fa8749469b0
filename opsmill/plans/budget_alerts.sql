-- with: series_core
-- Multi-window burn alerts for a 99% objective: burn summed over clusters and verb classes per
-- window and time; both windows above factor x 1%; runs of consecutive grid times; firing after hold.
WITH ws AS (SELECT CAST(unnest([300, 1800, 3600, 7200, 21600, 86400, 259200]) AS BIGINT) AS w),
cls AS (
    SELECT *, CASE WHEN verb IN ('LIST', 'GET') THEN 'read'
                   WHEN verb IN ('POST', 'PUT', 'PATCH', 'DELETE') THEN 'write' END AS verb_class
    FROM samples
    WHERE metric IN ('apiserver_request_duration_seconds_count',
                     'apiserver_request_duration_seconds_bucket', 'apiserver_request_total')
),
win AS (
    SELECT s.*, g.t, ws.w,
        lag(s.value) OVER (PARTITION BY s.sk, ws.w, g.t ORDER BY s.tsu) AS prev
    FROM cls s JOIN ws ON true
    JOIN grid g ON s.tsu > g.t - ws.w * 1000000 AND s.tsu <= g.t
    WHERE s.verb_class IS NOT NULL
),
inc AS (
    SELECT * EXCLUDE (tsu, value, prev),
        count(*) AS n, min(tsu) AS first_ts, max(tsu) AS last_ts, arg_min(value, tsu) AS first_v,
        sum(CASE WHEN prev IS NULL THEN 0
                 WHEN isnan(value) OR isnan(prev) THEN 'NaN'::DOUBLE
                 WHEN value < prev THEN value ELSE value - prev END) AS delta
    FROM win GROUP BY ALL HAVING count(*) >= 2
),
ext AS (
    SELECT *,
        (last_ts - first_ts) / 1e6 AS span,
        (last_ts - first_ts) / 1e6 / (n - 1) AS gap,
        CASE WHEN delta > 0 AND NOT isnan(delta) AND first_v >= 0 AND NOT isnan(first_v)
             THEN least((first_ts - (t - w * 1000000)) / 1e6, (last_ts - first_ts) / 1e6 * first_v / delta)
             ELSE (first_ts - (t - w * 1000000)) / 1e6 END AS a0,
        (t - last_ts) / 1e6 AS b0
    FROM inc
),
r AS (
    SELECT *,
        delta * (span + CASE WHEN a0 >= 1.1 * gap THEN gap / 2 ELSE a0 END
                      + CASE WHEN b0 >= 1.1 * gap THEN gap / 2 ELSE b0 END) / span / w AS rate
    FROM ext
),
g AS (
    SELECT cluster, verb_class, w, t,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_duration_seconds_count') AS cnt,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_duration_seconds_bucket' AND le = '1'
            AND (verb_class = 'write' OR scope IS NULL OR scope IN ('resource', ''))) AS b1,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_duration_seconds_bucket' AND le = '5'
            AND verb_class = 'read' AND scope = 'namespace') AS b5,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_duration_seconds_bucket' AND le = '30'
            AND verb_class = 'read' AND scope = 'cluster') AS b30,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_total'
            AND regexp_full_match(code, '5..')) AS errors,
        sum(rate) FILTER (WHERE metric = 'apiserver_request_total') AS total
    FROM r GROUP BY cluster, verb_class, w, t
),
burn AS (
    SELECT *, CASE WHEN verb_class = 'read' THEN cnt - (coalesce(b1, 0) + b5 + b30)
                   ELSE cnt - b1 END + errors AS bad
    FROM g
    WHERE cnt IS NOT NULL AND errors IS NOT NULL AND total IS NOT NULL
      AND (CASE WHEN verb_class = 'read' THEN b5 IS NOT NULL AND b30 IS NOT NULL
                ELSE b1 IS NOT NULL END)
),
b2 AS (
    SELECT w, t, CASE WHEN total <> 0 THEN bad / total
                      WHEN isnan(bad) OR bad = 0 THEN 'NaN'::DOUBLE
                      WHEN bad > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS br
    FROM burn
),
per AS (SELECT w, t, sum(br) AS burn FROM b2 GROUP BY w, t),
spec AS (
    SELECT * FROM (VALUES (3600, 300, 14.4, 120, 'critical'), (21600, 1800, 6.0, 900, 'critical'),
                          (86400, 7200, 3.0, 3600, 'warning'), (259200, 21600, 1.0, 10800, 'warning'))
        AS s(long_seconds, short_seconds, factor, hold, severity)
),
hold AS (
    SELECT s.*, l.t, l.burn AS long_burn, sh.burn AS short_burn
    FROM spec s JOIN per l ON l.w = s.long_seconds
    JOIN per sh ON sh.w = s.short_seconds AND sh.t = l.t
    WHERE l.burn > s.factor * 0.01 AND NOT isnan(l.burn)
      AND sh.burn > s.factor * 0.01 AND NOT isnan(sh.burn)
),
isl AS (
    SELECT *, t / 60000000 - row_number() OVER (PARTITION BY long_seconds, short_seconds ORDER BY t) AS island
    FROM hold
),
runs AS (
    SELECT *, min(t) OVER (PARTITION BY long_seconds, short_seconds, island) AS active_at FROM isl
)
SELECT CAST(long_seconds AS BIGINT) AS long_seconds, CAST(short_seconds AS BIGINT) AS short_seconds,
    severity, make_timestamp(t) AS t, long_burn, short_burn,
    CASE WHEN t - active_at >= CAST(hold AS BIGINT) * 1000000 THEN 'firing' ELSE 'pending' END AS state,
    make_timestamp(active_at) AS active_at
FROM runs
