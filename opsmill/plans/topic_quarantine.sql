-- Upload notices kept out of the table: tombstones and values that are not JSON objects.
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages)
SELECT topic, "partition", "offset", publish_time,
    CASE WHEN value IS NULL THEN 'tombstone' ELSE 'not a JSON object' END AS reason
FROM d
WHERE value IS NULL OR try_cast(decode(value) AS JSON) IS NULL
   OR json_type(try_cast(decode(value) AS JSON)) <> 'OBJECT'
