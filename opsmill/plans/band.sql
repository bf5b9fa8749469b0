-- with: series_core
-- Used share of each volume at the last grid time, with its status band.
WITH j AS (
    SELECT a.instance, a.namespace, a.persistentvolumeclaim,
        1 - CASE WHEN c.value <> 0 THEN a.value / c.value
                 WHEN isnan(a.value) OR a.value = 0 THEN 'NaN'::DOUBLE
                 WHEN a.value > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS used_share
    FROM at5 a JOIN at5 c
      ON a.metric = 'kubelet_volume_stats_available_bytes'
     AND c.metric = 'kubelet_volume_stats_capacity_bytes' AND a.t = c.t
     AND a.sk IS NOT NULL
     AND (a.cluster, a.job, a.instance, a.namespace, a.pod, a.container, a.node, a.service, a.verb,
          a.code, a.scope, a.resource, a.le, a.mode, a.cpu, a.device, a.mountpoint,
          a.persistentvolumeclaim, a.owner_kind, a.owner_name, a.replicaset, a.deployment, a.phase,
          a.version)
         IS NOT DISTINCT FROM
         (c.cluster, c.job, c.instance, c.namespace, c.pod, c.container, c.node, c.service, c.verb,
          c.code, c.scope, c.resource, c.le, c.mode, c.cpu, c.device, c.mountpoint,
          c.persistentvolumeclaim, c.owner_kind, c.owner_name, c.replicaset, c.deployment, c.phase,
          c.version)
    WHERE a.t = (SELECT max(t) FROM grid)
)
SELECT instance, namespace, persistentvolumeclaim, used_share,
    CASE WHEN isnan(used_share) THEN NULL WHEN used_share < 0.75 THEN 'ok'
         WHEN used_share < 0.9 THEN 'warning' ELSE 'critical' END AS band
FROM j
