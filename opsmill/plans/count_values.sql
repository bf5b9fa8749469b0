-- with: series_core
-- Series per distinct configuration hash value, per namespace and time.
SELECT namespace,
    CASE WHEN isnan(value) THEN 'NaN'
         WHEN value = floor(value) AND abs(value) < 1e15 THEN CAST(CAST(value AS HUGEINT) AS VARCHAR)
         ELSE CAST(value AS VARCHAR) END AS config_hash,
    make_timestamp(t) AS t, count(*) AS series_count
FROM at5 WHERE metric = 'alertmanager_config_hash'
GROUP BY namespace, value, t
