-- with: series_core
-- Latest value of each 'up' series at every grid time within a five-minute lookback.
SELECT cluster, job, instance, node, namespace, service, make_timestamp(t) AS t, value
FROM at5 WHERE metric = 'up'
