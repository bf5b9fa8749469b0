-- with: series_core
-- Node load reduced per series over the whole range.
SELECT instance, node,
    CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE avg(value) END AS mean_value,
    coalesce(min(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS min_value,
    coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS max_value,
    arg_max(value, tsu) AS last_value,
    arg_max(value, tsu) FILTER (WHERE NOT isnan(value)) AS last_number,
    count(*) AS samples
FROM samples WHERE metric = 'node_load1'
GROUP BY sk, instance, node
