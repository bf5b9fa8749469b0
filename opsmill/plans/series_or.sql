-- with: series_core
-- Available memory, plus total memory where an instance has no available-memory series.
SELECT metric, instance, make_timestamp(t) AS t, value FROM at5
WHERE metric = 'node_memory_MemAvailable_bytes'
UNION ALL
SELECT metric, instance, make_timestamp(t) AS t, value FROM at5 r
WHERE metric = 'node_memory_MemTotal_bytes'
  AND NOT EXISTS (SELECT 1 FROM at5 l WHERE l.metric = 'node_memory_MemAvailable_bytes'
                  AND l.instance IS NOT DISTINCT FROM r.instance AND l.t = r.t)
