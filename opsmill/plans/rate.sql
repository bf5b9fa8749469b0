-- with: series_core
-- Per-second five-minute rate of API requests per series.
SELECT instance, verb, scope, resource, code, make_timestamp(t) AS t, rate
FROM rate5 WHERE metric = 'apiserver_request_total'
