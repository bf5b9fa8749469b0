-- with: series_core
-- Largest five-minute request rate over the trailing half hour of grid times.
SELECT o.instance, o.verb, o.scope, o.resource, o.code, make_timestamp(g.t) AS t,
    coalesce(max(o.rate) FILTER (WHERE NOT isnan(o.rate)), 'NaN'::DOUBLE) AS max_rate
FROM rate5 o JOIN grid g ON o.t > g.t - 1800000000 AND o.t <= g.t
WHERE o.metric = 'apiserver_request_total'
GROUP BY o.sk, o.instance, o.verb, o.scope, o.resource, o.code, g.t
