-- with: series_core
-- Clock offset in milliseconds: absolute, floor, ceiling, clamped at zero; NaN kept.
SELECT instance, make_timestamp(t) AS t,
    abs(value * 1000) AS abs_ms,
    CASE WHEN isnan(value) THEN 'NaN'::DOUBLE ELSE floor(value * 1000) END AS floor_ms,
    CASE WHEN isnan(value) THEN 'NaN'::DOUBLE ELSE ceil(value * 1000) END AS ceil_ms,
    CASE WHEN isnan(value) THEN 'NaN'::DOUBLE ELSE greatest(value * 1000, 0) END AS clamped_ms
FROM at5 WHERE metric = 'node_timex_offset_seconds'
