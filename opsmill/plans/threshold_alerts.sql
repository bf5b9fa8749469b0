-- with: series_core
-- Alert timeline of the rule table (without rendered messages): series of each rule's metric whose
-- match label wholly matches the rule regex, IEEE comparison, runs of consecutive grid times,
-- pending then firing after the hold, and inhibition by severity and by the inhibitor alert.
WITH sel AS (
    SELECT a.*, r.rule_id, r.alertname, r.severity, r.hold_seconds
    FROM at5 a JOIN alert_rules r ON a.metric = r.metric
    WHERE (r.match_regex IS NULL
           OR regexp_full_match(coalesce(CASE r.match_label WHEN 'cluster' THEN a.cluster WHEN 'job' THEN a.job WHEN 'instance' THEN a.instance WHEN 'namespace' THEN a.namespace WHEN 'pod' THEN a.pod WHEN 'container' THEN a.container WHEN 'node' THEN a.node WHEN 'service' THEN a.service WHEN 'verb' THEN a.verb WHEN 'code' THEN a.code WHEN 'scope' THEN a.scope WHEN 'resource' THEN a.resource WHEN 'le' THEN a.le WHEN 'mode' THEN a.mode WHEN 'cpu' THEN a.cpu WHEN 'device' THEN a.device WHEN 'mountpoint' THEN a.mountpoint WHEN 'persistentvolumeclaim' THEN a.persistentvolumeclaim WHEN 'owner_kind' THEN a.owner_kind WHEN 'owner_name' THEN a.owner_name WHEN 'replicaset' THEN a.replicaset WHEN 'deployment' THEN a.deployment WHEN 'phase' THEN a.phase WHEN 'version' THEN a.version END, ''), r.match_regex))
      AND CASE WHEN r.op = '!=' THEN isnan(a.value) OR isnan(r.threshold) OR a.value <> r.threshold
               WHEN isnan(a.value) OR isnan(r.threshold) THEN false
               WHEN r.op = '>' THEN a.value > r.threshold
               WHEN r.op = '<' THEN a.value < r.threshold
               WHEN r.op = '>=' THEN a.value >= r.threshold
               WHEN r.op = '<=' THEN a.value <= r.threshold
               WHEN r.op = '==' THEN a.value = r.threshold
               ELSE false END
),
isl AS (
    SELECT *, t // 60000000 - row_number() OVER (PARTITION BY rule_id, sk ORDER BY t) AS island
    FROM sel
),
runs AS (
    SELECT *, min(t) OVER (PARTITION BY rule_id, sk, island) AS active_at FROM isl
),
st AS (
    SELECT *, CASE WHEN t - active_at >= hold_seconds * 1000000 THEN 'firing' ELSE 'pending' END AS state,
        concat_ws(',',
        CASE WHEN cluster IS NOT NULL THEN 'cluster="' || cluster || '"' END,
        CASE WHEN job IS NOT NULL THEN 'job="' || job || '"' END,
        CASE WHEN instance IS NOT NULL THEN 'instance="' || instance || '"' END,
        CASE WHEN namespace IS NOT NULL THEN 'namespace="' || namespace || '"' END,
        CASE WHEN pod IS NOT NULL THEN 'pod="' || pod || '"' END,
        CASE WHEN container IS NOT NULL THEN 'container="' || container || '"' END,
        CASE WHEN node IS NOT NULL THEN 'node="' || node || '"' END,
        CASE WHEN service IS NOT NULL THEN 'service="' || service || '"' END,
        CASE WHEN verb IS NOT NULL THEN 'verb="' || verb || '"' END,
        CASE WHEN code IS NOT NULL THEN 'code="' || code || '"' END,
        CASE WHEN scope IS NOT NULL THEN 'scope="' || scope || '"' END,
        CASE WHEN resource IS NOT NULL THEN 'resource="' || resource || '"' END,
        CASE WHEN le IS NOT NULL THEN 'le="' || le || '"' END,
        CASE WHEN mode IS NOT NULL THEN 'mode="' || mode || '"' END,
        CASE WHEN cpu IS NOT NULL THEN 'cpu="' || cpu || '"' END,
        CASE WHEN device IS NOT NULL THEN 'device="' || device || '"' END,
        CASE WHEN mountpoint IS NOT NULL THEN 'mountpoint="' || mountpoint || '"' END,
        CASE WHEN persistentvolumeclaim IS NOT NULL THEN 'persistentvolumeclaim="' || persistentvolumeclaim || '"' END,
        CASE WHEN owner_kind IS NOT NULL THEN 'owner_kind="' || owner_kind || '"' END,
        CASE WHEN owner_name IS NOT NULL THEN 'owner_name="' || owner_name || '"' END,
        CASE WHEN replicaset IS NOT NULL THEN 'replicaset="' || replicaset || '"' END,
        CASE WHEN deployment IS NOT NULL THEN 'deployment="' || deployment || '"' END,
        CASE WHEN phase IS NOT NULL THEN 'phase="' || phase || '"' END,
        CASE WHEN version IS NOT NULL THEN 'version="' || version || '"' END) AS labels
    FROM runs
),
flags AS (
    SELECT alertname, namespace, t,
        bool_or(state = 'firing' AND severity = 'critical') AS crit,
        bool_or(state = 'firing' AND severity = 'warning') AS warn
    FROM st GROUP BY alertname, namespace, t
),
inhib AS (
    SELECT namespace, t, bool_or(state = 'firing' AND alertname = 'InfoInhibitor') AS inh
    FROM st GROUP BY namespace, t
)
SELECT s.rule_id, s.alertname, s.severity, s.labels, s.namespace, make_timestamp(s.t) AS t, s.value,
    s.state, make_timestamp(s.active_at) AS active_at,
    coalesce((s.severity IN ('warning', 'info') AND f.crit)
             OR (s.severity = 'info' AND f.warn)
             OR (s.severity = 'info' AND i.inh), false) AS muted
FROM st s
LEFT JOIN flags f ON f.alertname = s.alertname AND f.namespace IS NOT DISTINCT FROM s.namespace AND f.t = s.t
LEFT JOIN inhib i ON i.namespace IS NOT DISTINCT FROM s.namespace AND i.t = s.t
