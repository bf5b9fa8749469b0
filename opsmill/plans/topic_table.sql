-- Upload notices in the newest record schema: one row per (topic, partition, offset),
-- values that are JSON objects only; missing fields are null.
WITH d AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM topic_messages
),
j AS (
    SELECT *, try_cast(decode(value) AS JSON) AS doc
    FROM d
    WHERE value IS NOT NULL
)
SELECT topic, "partition", "offset", publish_time,
    CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
    schema_version,
    doc ->> 'bucket' AS bucket,
    doc ->> 'object' AS object,
    doc ->> 'uploader' AS uploader,
    TRY_CAST(doc -> 'size_bytes' AS BIGINT) AS size_bytes
FROM j
WHERE doc IS NOT NULL AND json_type(doc) = 'OBJECT'
