-- Per target in (sent_at, probe_id) order: failed probes, the run of failures ending at each
-- probe, failures within the trailing 360 seconds, and the alert rule (run >= 4 or window >= 6).
WITH p AS (
    SELECT probe_id, target, sent_at,
        (NOT ok) OR coalesce(latency_ms > 60, false) AS failed
    FROM probe_results
),
numbered AS (
    SELECT probe_id, target, sent_at, failed,
        row_number() OVER (PARTITION BY target ORDER BY sent_at, probe_id) AS rn
    FROM p
),
runs AS (
    SELECT *,
        max(CASE WHEN NOT failed THEN rn END) OVER (PARTITION BY target ORDER BY rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_ok
    FROM numbered
),
counted AS (
    SELECT r.*,
        (SELECT count(*) FROM p q
         WHERE q.target = r.target AND q.failed
           AND q.sent_at > r.sent_at - INTERVAL 360 SECOND AND q.sent_at <= r.sent_at) AS window_failures
    FROM runs r
)
SELECT probe_id, target, sent_at, failed,
    CAST(CASE WHEN NOT failed THEN 0 ELSE rn - coalesce(last_ok, 0) END AS BIGINT) AS consecutive_failures,
    CAST(window_failures AS BIGINT) AS window_failures,
    (CASE WHEN NOT failed THEN 0 ELSE rn - coalesce(last_ok, 0) END) >= 4 OR window_failures >= 6 AS alert
FROM counted
