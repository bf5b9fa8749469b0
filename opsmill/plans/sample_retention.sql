-- Samples newer than the ten-day cutoff before 2026-03-12 00:10 UTC.
SELECT * FROM metric_samples
WHERE ts > TIMESTAMPTZ '2026-03-12 00:10:00+00' - INTERVAL 10 DAY
