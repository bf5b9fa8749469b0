-- Alerts that fired, with what the logs of their namespace said meanwhile.
WITH alerts AS (
@threshold_alerts
),
docs AS (
SELECT *, coalesce(lower(log_level) IN ('err', 'error', 'crit', 'critical', 'fatal', 'severe', 'alert', 'emerg', 'emergency'), false) AS bad
FROM (
@log_documents
)),
incidents AS (
    SELECT rule_id, labels, active_at, any_value(alertname) AS alertname, any_value(severity) AS severity, namespace,
        max(t) + INTERVAL 60 SECOND AS ended_at
    FROM alerts WHERE namespace IS NOT NULL
    GROUP BY rule_id, labels, active_at, namespace HAVING bool_or(state = 'firing')
),
pods_of AS (
    SELECT i.rule_id, i.labels, i.active_at, d.pod, count(d.path) AS documents, count(*) FILTER (d.bad) AS errors,
        min(d.ts) FILTER (d.bad) AS first_error
    FROM incidents i LEFT JOIN docs d ON d.namespace = i.namespace
        AND epoch_us(d.ts) >= epoch_us(i.active_at) AND epoch_us(d.ts) < epoch_us(i.ended_at)
    GROUP BY ALL
)
SELECT i.*, p.documents, p.errors, p.first_error, p.worst_pod
FROM incidents i JOIN (
    SELECT rule_id, labels, active_at, CAST(sum(documents) AS BIGINT) AS documents, CAST(sum(errors) AS BIGINT) AS errors,
        min(first_error) AS first_error, first(pod ORDER BY errors DESC, pod) FILTER (errors > 0) AS worst_pod
    FROM pods_of GROUP BY ALL
) p USING (rule_id, labels, active_at)
