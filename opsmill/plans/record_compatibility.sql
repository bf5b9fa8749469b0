-- Whether each record version can read what each other version of its topic wrote.
WITH docs AS (
    SELECT DISTINCT topic, schema_version, "partition", "offset", try_cast(try(decode(value)) AS JSON) AS doc
    FROM topic_messages
),
objects AS (SELECT * FROM docs WHERE json_type(doc) = 'OBJECT'),
versions AS (SELECT topic, schema_version AS v, count(*) AS n FROM objects GROUP BY ALL),
entries AS (
    SELECT topic, schema_version AS v, e.key AS field,
        CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
    FROM objects, json_each(doc) AS e
),
fields AS (
    SELECT topic, v, field, count(kind) = any_value(n) AS required, list(DISTINCT kind) FILTER (kind IS NOT NULL) AS kinds
    FROM entries JOIN versions USING (topic, v) GROUP BY ALL
),
blocking AS (
    SELECT r.topic, r.v AS reader, w.v AS writer, f.field
    FROM versions r JOIN versions w ON r.topic = w.topic AND r.v != w.v
    JOIN fields f ON f.topic = r.topic AND f.v = r.v
    LEFT JOIN fields g ON g.topic = w.topic AND g.v = w.v AND g.field = f.field
    WHERE (f.required AND NOT coalesce(g.required, false))
        OR (len(f.kinds) > 0 AND len(list_filter(g.kinds, lambda k: NOT list_contains(f.kinds, k))) > 0)
)
SELECT r.topic, r.v AS reader_version, w.v AS writer_version, count(b.field) = 0 AS compatible,
    string_agg(b.field, ',' ORDER BY b.field) AS blocked_by
FROM versions r JOIN versions w ON r.topic = w.topic AND r.v != w.v
LEFT JOIN blocking b ON b.topic = r.topic AND b.reader = r.v AND b.writer = w.v
GROUP BY ALL
