-- with: series_core
-- Rate between the last two samples of each five-minute window of node CPU counters.
WITH last2 AS (
    SELECT *, row_number() OVER (PARTITION BY sk, t ORDER BY tsu DESC) AS k
    FROM win5 WHERE metric = 'node_cpu_seconds_total'
)
SELECT instance, cpu, mode, make_timestamp(t) AS t,
    (CASE WHEN isnan(value) OR isnan(prev) THEN 'NaN'::DOUBLE
          WHEN value < prev THEN value ELSE value - prev END)
    / ((tsu - lag_ts) / 1e6) AS instant_rate
FROM (SELECT *, lead(tsu) OVER (PARTITION BY sk, t ORDER BY k DESC) AS dummy,
             lag(tsu) OVER (PARTITION BY sk, t ORDER BY tsu) AS lag_ts
      FROM last2)
WHERE k = 1 AND prev IS NOT NULL
