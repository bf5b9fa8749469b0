-- with: series_core
-- Free space in GiB, its IEEE inverse and its square.
SELECT instance, mountpoint, device, make_timestamp(t) AS t,
    value / 1073741824.0 AS gib,
    CASE WHEN value / 1073741824.0 <> 0 THEN 1.0 / (value / 1073741824.0)
         ELSE 'Infinity'::DOUBLE END AS inverse_gib,
    power(value / 1073741824.0, 2) AS squared_gib
FROM at5 WHERE metric = 'node_filesystem_avail_bytes'
