-- with: series_core
-- Server-error share of API request rates per cluster and time.
SELECT cluster, make_timestamp(t) AS t, errors, total,
    CASE WHEN total <> 0 THEN errors / total
         WHEN isnan(errors) OR errors = 0 THEN 'NaN'::DOUBLE
         WHEN errors > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS ratio
FROM (
    SELECT cluster, t, sum(rate) FILTER (WHERE regexp_full_match(code, '5..')) AS errors,
        count(*) FILTER (WHERE regexp_full_match(code, '5..')) AS n_err, sum(rate) AS total
    FROM rate5 WHERE metric = 'apiserver_request_total' GROUP BY cluster, t
) WHERE n_err > 0
