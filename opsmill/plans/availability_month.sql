-- Availability of the API over the last thirty days of the request history, in one pass over all samples.
WITH samples AS (
    SELECT metric, cluster, job, instance, verb, scope, resource, code, le, ts, max(value) AS value
    FROM request_history
    WHERE ts >= (SELECT date_trunc('day', max(ts)) FROM request_history) - INTERVAL 29 DAY
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, cluster, job, instance, verb, scope, resource, code, le ORDER BY ts) AS before
    FROM samples
),
grown AS (
    SELECT *, CASE WHEN before IS NULL THEN 0 WHEN value < before THEN value ELSE value - before END AS g,
        CASE WHEN verb IN ('LIST', 'GET') THEN 'read' WHEN verb IN ('POST', 'PUT', 'PATCH', 'DELETE') THEN 'write' END AS kind
    FROM steps
),
sums AS (
    SELECT cluster, CASE WHEN GROUPING(kind) = 1 THEN 'all' ELSE kind END AS verb_class,
        coalesce(sum(g) FILTER (metric = 'apiserver_request_total'), 0) AS total_requests,
        coalesce(sum(g) FILTER (metric = 'apiserver_request_duration_seconds_count'), 0)
        - coalesce(sum(g) FILTER (metric = 'apiserver_request_duration_seconds_bucket' AND (
            (le = '1' AND (kind = 'write' OR coalesce(scope, '') IN ('', 'resource')))
            OR (kind = 'read' AND le = '5' AND scope = 'namespace') OR (kind = 'read' AND le = '30' AND scope = 'cluster'))), 0)
        + coalesce(sum(g) FILTER (metric = 'apiserver_request_total' AND code LIKE '5__'), 0) AS bad_requests
    FROM grown WHERE kind IS NOT NULL
    GROUP BY GROUPING SETS ((cluster, kind), (cluster))
)
SELECT cluster, verb_class, total_requests, bad_requests, 1 - bad_requests / total_requests AS availability,
    1 - bad_requests / total_requests / 0.01 AS budget_left
FROM sums
