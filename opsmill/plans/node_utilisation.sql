-- with: series_core
-- Per-node CPU utilisation, load per CPU, memory utilisation and receive rate; missing parts null.
WITH present AS (
    SELECT DISTINCT instance, t FROM at5 WHERE starts_with(metric, 'node_')
), cpus AS (
    SELECT instance, t, count(*) AS cpus FROM at5
    WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY instance, t
), idle AS (
    SELECT instance, t, sum(rate) AS idle FROM rate5
    WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' GROUP BY instance, t
), newest AS (
    SELECT *, arg_max(s.tsu, s.tsu) OVER () AS dummy FROM (
        SELECT a.*, (SELECT max(x.tsu) FROM samples x WHERE x.sk IS NOT DISTINCT FROM a.sk
                     AND x.tsu > a.t - 300000000 AND x.tsu <= a.t) AS tsu
        FROM at5 a WHERE metric IN ('node_load1', 'node_memory_MemAvailable_bytes',
                                    'node_memory_MemTotal_bytes')) s
), load AS (
    SELECT instance, t, arg_max(value, (tsu, value)) AS load FROM newest
    WHERE metric = 'node_load1' GROUP BY instance, t
), mem AS (
    SELECT instance, t,
        arg_max(value, (tsu, value)) FILTER (WHERE metric = 'node_memory_MemAvailable_bytes') AS avail,
        arg_max(value, (tsu, value)) FILTER (WHERE metric = 'node_memory_MemTotal_bytes') AS total
    FROM newest WHERE metric IN ('node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes')
    GROUP BY instance, t
), rx AS (
    SELECT instance, t, sum(rate) AS receive FROM rate5
    WHERE metric = 'node_network_receive_bytes_total' AND (device IS NULL OR device <> 'lo')
    GROUP BY instance, t
), j AS (
    SELECT p.instance, p.t, cpus.cpus, idle.idle, load.load, mem.avail, mem.total, rx.receive
    FROM present p
    LEFT JOIN cpus ON cpus.instance IS NOT DISTINCT FROM p.instance AND cpus.t = p.t
    LEFT JOIN idle ON idle.instance IS NOT DISTINCT FROM p.instance AND idle.t = p.t
    LEFT JOIN load ON load.instance IS NOT DISTINCT FROM p.instance AND load.t = p.t
    LEFT JOIN mem ON mem.instance IS NOT DISTINCT FROM p.instance AND mem.t = p.t
    LEFT JOIN rx ON rx.instance IS NOT DISTINCT FROM p.instance AND rx.t = p.t
)
SELECT instance, make_timestamp(t) AS t, cpus,
    1 - CASE WHEN cpus <> 0 THEN idle / cpus WHEN idle IS NULL OR cpus IS NULL THEN NULL
             WHEN isnan(idle) OR idle = 0 THEN 'NaN'::DOUBLE
             WHEN idle > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS cpu_utilisation,
    CASE WHEN cpus <> 0 THEN load / cpus WHEN load IS NULL OR cpus IS NULL THEN NULL
         WHEN isnan(load) OR load = 0 THEN 'NaN'::DOUBLE
         WHEN load > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS load_per_cpu,
    1 - CASE WHEN total <> 0 THEN avail / total WHEN avail IS NULL OR total IS NULL THEN NULL
             WHEN isnan(avail) OR avail = 0 THEN 'NaN'::DOUBLE
             WHEN avail > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS memory_utilisation,
    receive
FROM j
