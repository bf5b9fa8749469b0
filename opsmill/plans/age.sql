-- with: series_core
-- Evaluation time minus the newest written sample timestamp.
SELECT instance, service, make_timestamp(t) AS t, t / 1e6 - value AS age_seconds
FROM at5 WHERE metric = 'prometheus_remote_storage_highest_timestamp_in_seconds'
