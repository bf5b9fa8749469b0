-- with: series_core
-- Clock offset beyond 50 ms whose five-minute slope does not point back toward zero.
WITH w AS (
    SELECT s.*, g.t, (s.tsu - g.t) / 1e6 AS x
    FROM samples s JOIN grid g ON s.tsu > g.t - 300000000 AND s.tsu <= g.t
    WHERE s.metric = 'node_timex_offset_seconds'
), f AS (
    SELECT sk, t, CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE regr_slope(value, x) END AS slope
    FROM w GROUP BY sk, t HAVING count(*) >= 2
)
SELECT o.instance, make_timestamp(o.t) AS t, o.value AS offset, f.slope
FROM at5 o JOIN f ON f.sk IS NOT DISTINCT FROM o.sk AND f.t = o.t
WHERE o.metric = 'node_timex_offset_seconds' AND NOT isnan(o.value) AND NOT isnan(f.slope)
  AND ((o.value > 0.05 AND f.slope >= 0) OR (o.value < -0.05 AND f.slope <= 0))
