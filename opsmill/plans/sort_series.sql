-- with: series_core
-- Node load at the last grid time ranked from largest; NaN last; ties by instance.
SELECT instance, value,
    row_number() OVER (ORDER BY CASE WHEN isnan(value) THEN 1 ELSE 0 END,
                                CASE WHEN isnan(value) THEN 0 ELSE value END DESC,
                                CAST(instance AS BLOB)) AS rank
FROM at5 WHERE metric = 'node_load1' AND t = (SELECT max(t) FROM grid)
