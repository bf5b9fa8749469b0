-- with: series_core
-- Filesystems under 15% (10%) free whose six-hour linear trend runs out within a day (four hours).
WITH w AS (
    SELECT s.*, g.t, (s.tsu - g.t) / 1e6 AS x
    FROM samples s JOIN grid g ON s.tsu > g.t - 21600000000 AND s.tsu <= g.t
    WHERE s.metric = 'node_filesystem_avail_bytes'
), f AS (
    SELECT sk, t, bool_or(isnan(value)) AS has_nan,
        regr_slope(value, x) AS slope, regr_intercept(value, x) AS intercept
    FROM w GROUP BY sk, t HAVING count(*) >= 2
), p AS (
    SELECT a.sk, a.instance, a.mountpoint, a.device, a.t,
        100 * CASE WHEN s.value <> 0 THEN a.value / s.value
                   WHEN isnan(a.value) OR a.value = 0 THEN 'NaN'::DOUBLE
                   WHEN a.value > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS pct
    FROM at5 a JOIN at5 s
      ON a.metric = 'node_filesystem_avail_bytes' AND s.metric = 'node_filesystem_size_bytes'
     AND a.t = s.t
     AND (a.cluster, a.job, a.instance, a.namespace, a.pod, a.container, a.node, a.service, a.verb,
          a.code, a.scope, a.resource, a.le, a.mode, a.cpu, a.device, a.mountpoint,
          a.persistentvolumeclaim, a.owner_kind, a.owner_name, a.replicaset, a.deployment, a.phase,
          a.version)
         IS NOT DISTINCT FROM
         (s.cluster, s.job, s.instance, s.namespace, s.pod, s.container, s.node, s.service, s.verb,
          s.code, s.scope, s.resource, s.le, s.mode, s.cpu, s.device, s.mountpoint,
          s.persistentvolumeclaim, s.owner_kind, s.owner_name, s.replicaset, s.deployment, s.phase,
          s.version)
), j AS (
    SELECT p.*, CASE WHEN f.has_nan THEN 'NaN'::DOUBLE ELSE f.intercept + f.slope * 86400 END AS f1d,
        CASE WHEN f.has_nan THEN 'NaN'::DOUBLE ELSE f.intercept + f.slope * 14400 END AS f4h
    FROM p JOIN f ON f.sk IS NOT DISTINCT FROM p.sk AND f.t = p.t
)
SELECT instance, mountpoint, device, make_timestamp(t) AS t, 'warning' AS severity, pct FROM j
WHERE NOT isnan(pct) AND pct < 15 AND NOT isnan(f1d) AND f1d < 0
UNION ALL
SELECT instance, mountpoint, device, make_timestamp(t), 'critical', pct FROM j
WHERE NOT isnan(pct) AND pct < 10 AND NOT isnan(f4h) AND f4h < 0
