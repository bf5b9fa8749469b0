-- with: series_core
-- Newest ingested minus newest sent timestamp (maxima over five minutes) per queue.
WITH m AS (
    SELECT s.sk, s.metric, s.instance, s.service, g.t,
        coalesce(max(s.value) FILTER (WHERE NOT isnan(s.value)), 'NaN'::DOUBLE) AS v
    FROM samples s JOIN grid g ON s.tsu > g.t - 300000000 AND s.tsu <= g.t
    WHERE s.metric IN ('prometheus_remote_storage_highest_timestamp_in_seconds',
                       'prometheus_remote_storage_queue_highest_sent_timestamp_seconds')
    GROUP BY s.sk, s.metric, s.instance, s.service, g.t
)
SELECT h.instance, h.service, make_timestamp(h.t) AS t, h.v - s.v AS lag_seconds,
    coalesce(h.v - s.v > 120 AND NOT isnan(h.v - s.v), false) AS behind
FROM m h JOIN m s ON h.metric = 'prometheus_remote_storage_highest_timestamp_in_seconds'
    AND s.metric = 'prometheus_remote_storage_queue_highest_sent_timestamp_seconds'
    AND h.instance IS NOT DISTINCT FROM s.instance AND h.service IS NOT DISTINCT FROM s.service
    AND h.t = s.t
