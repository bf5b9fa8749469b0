-- with: series_core
-- Least-squares slope of the clock offset against time over ten minutes (two samples needed).
WITH w AS (
    SELECT s.*, g.t, (s.tsu - g.t) / 1e6 AS x
    FROM samples s JOIN grid g ON s.tsu > g.t - 600000000 AND s.tsu <= g.t
    WHERE s.metric = 'node_timex_offset_seconds'
)
SELECT instance, make_timestamp(t) AS t,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE regr_slope(value, x) END AS slope
FROM w GROUP BY sk, instance, t HAVING count(*) >= 2
