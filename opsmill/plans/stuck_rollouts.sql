-- with: series_core
-- Deployments below their desired replicas with no change in available replicas for ten minutes.
WITH w AS (
    SELECT s.*, g.t, lag(s.value) OVER (PARTITION BY s.sk, g.t ORDER BY s.tsu) AS p
    FROM samples s JOIN grid g ON s.tsu > g.t - 600000000 AND s.tsu <= g.t
    WHERE s.metric = 'kube_deployment_status_replicas_available'
), ch AS (
    SELECT sk, t, count(*) FILTER (WHERE p IS NOT NULL AND NOT (isnan(p) AND isnan(value))
                                   AND (isnan(p) OR isnan(value) OR p <> value)) AS changes
    FROM w GROUP BY sk, t
)
SELECT s.instance, s.namespace, s.deployment, make_timestamp(s.t) AS t, s.value AS spec,
    a.value AS available
FROM at5 s JOIN at5 a
  ON s.metric = 'kube_deployment_spec_replicas' AND a.metric = 'kube_deployment_status_replicas_available'
 AND s.t = a.t
 AND (s.cluster, s.job, s.instance, s.namespace, s.pod, s.container, s.node, s.service, s.verb,
      s.code, s.scope, s.resource, s.le, s.mode, s.cpu, s.device, s.mountpoint,
      s.persistentvolumeclaim, s.owner_kind, s.owner_name, s.replicaset, s.deployment, s.phase,
      s.version)
     IS NOT DISTINCT FROM
     (a.cluster, a.job, a.instance, a.namespace, a.pod, a.container, a.node, a.service, a.verb,
      a.code, a.scope, a.resource, a.le, a.mode, a.cpu, a.device, a.mountpoint,
      a.persistentvolumeclaim, a.owner_kind, a.owner_name, a.replicaset, a.deployment, a.phase,
      a.version)
JOIN ch ON ch.sk IS NOT DISTINCT FROM a.sk AND ch.t = a.t
WHERE ch.changes = 0 AND s.value > a.value AND NOT isnan(s.value) AND NOT isnan(a.value)
