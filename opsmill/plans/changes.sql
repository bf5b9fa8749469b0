-- with: series_core
-- Value changes of available replicas between consecutive samples inside a 15-minute window.
WITH w AS (
    SELECT s.*, g.t, lag(s.value) OVER (PARTITION BY s.sk, g.t ORDER BY s.tsu) AS p
    FROM samples s JOIN grid g ON s.tsu > g.t - 900000000 AND s.tsu <= g.t
    WHERE s.metric = 'kube_deployment_status_replicas_available'
)
SELECT instance, namespace, deployment, make_timestamp(t) AS t,
    CAST(count(*) FILTER (WHERE p IS NOT NULL AND NOT (isnan(p) AND isnan(value))
                               AND (isnan(p) OR isnan(value) OR p <> value)) AS DOUBLE) AS changes
FROM w GROUP BY sk, instance, namespace, deployment, t
