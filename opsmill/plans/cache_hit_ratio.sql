-- with: series_core
-- Cache hit percentage per broker from hit and miss rates.
SELECT instance, make_timestamp(t) AS t, hits, misses,
    CASE WHEN hits + misses <> 0 THEN 100 * hits / (hits + misses)
         WHEN isnan(hits) OR hits = 0 THEN 'NaN'::DOUBLE
         WHEN hits > 0 THEN 'Infinity'::DOUBLE ELSE '-Infinity'::DOUBLE END AS hit_pct
FROM (
    SELECT instance, t,
        sum(rate) FILTER (WHERE metric = 'broker_cache_hits_total') AS hits,
        sum(rate) FILTER (WHERE metric = 'broker_cache_misses_total') AS misses
    FROM rate5 WHERE metric IN ('broker_cache_hits_total', 'broker_cache_misses_total')
    GROUP BY instance, t
) WHERE hits IS NOT NULL AND misses IS NOT NULL
