-- with: series_core
-- Free filesystem bytes predicted 4 h ahead by a least-squares line over the trailing hour.
WITH w AS (
    SELECT s.*, g.t, (s.tsu - g.t) / 1e6 AS x
    FROM samples s JOIN grid g ON s.tsu > g.t - 3600000000 AND s.tsu <= g.t
    WHERE s.metric = 'node_filesystem_avail_bytes'
)
SELECT instance, mountpoint, device, make_timestamp(t) AS t,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE
         ELSE regr_intercept(value, x) + regr_slope(value, x) * 14400 END AS forecast
FROM w GROUP BY sk, instance, mountpoint, device, t HAVING count(*) >= 2
