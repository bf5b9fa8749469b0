-- with: series_core
-- Targets, down targets and flapping targets per job, namespace and service.
WITH w AS (
    SELECT s.*, g.t, lag(s.value) OVER (PARTITION BY s.sk, g.t ORDER BY s.tsu) AS p
    FROM samples s JOIN grid g ON s.tsu > g.t - 900000000 AND s.tsu <= g.t
    WHERE s.metric = 'up'
), ch AS (
    SELECT sk, t, count(*) FILTER (WHERE p IS NOT NULL AND NOT (isnan(p) AND isnan(value))
                                   AND (isnan(p) OR isnan(value) OR p <> value)) AS changes
    FROM w GROUP BY sk, t
)
SELECT job, namespace, service, make_timestamp(a.t) AS t, count(*) AS targets,
    count(*) FILTER (WHERE value = 0) AS down,
    100.0 * count(*) FILTER (WHERE value = 0) / count(*) AS down_pct,
    100.0 * count(*) FILTER (WHERE value = 0) / count(*) > 10 AS target_down,
    count(*) FILTER (WHERE ch.changes > 2) AS flapping
FROM at5 a LEFT JOIN ch ON ch.sk IS NOT DISTINCT FROM a.sk AND ch.t = a.t
WHERE a.metric = 'up'
GROUP BY job, namespace, service, a.t
