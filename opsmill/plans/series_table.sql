-- with: series_core
-- Node overview at the last grid time: load, memory, used share and CPU count per instance.
WITH now AS (
    SELECT * FROM at5 WHERE t = (SELECT max(t) FROM grid)
      AND metric IN ('node_load1', 'node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes',
                     'node_cpu_seconds_total')
), w AS (
    SELECT instance,
        max(value) FILTER (WHERE metric = 'node_load1') AS load1,
        max(value) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS memory_available_bytes,
        max(value) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS memory_total_bytes,
        count(DISTINCT cpu) FILTER (WHERE metric = 'node_cpu_seconds_total') AS cpu_count
    FROM now GROUP BY instance
)
SELECT instance, load1, memory_available_bytes, memory_total_bytes,
    1 - CASE WHEN memory_total_bytes <> 0 THEN memory_available_bytes / memory_total_bytes
             WHEN isnan(memory_available_bytes) OR memory_available_bytes = 0 THEN 'NaN'::DOUBLE
             WHEN memory_available_bytes > 0 THEN 'Infinity'::DOUBLE
             ELSE '-Infinity'::DOUBLE END AS memory_used_share,
    cpu_count
FROM w
