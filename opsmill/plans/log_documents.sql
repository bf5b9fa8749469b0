-- Log documents: log events branched on the container tag, parsed for the structured line
-- (captures promoted, message cleared, received_at set), misses tagged, daily index named.
WITH ev AS (
WITH inputs AS (
        SELECT input_id, input_type, tags,
            '^' || replace(regexp_replace("glob", '([.\[\](){}+?^$|\\])', '\\\1', 'g'), '*', '[^/]*') || '$' AS pat
        FROM log_inputs
    ),
    chosen AS (
        SELECT p.path, arg_min(i.input_type, i.input_id) AS input_type, arg_min(i.tags, i.input_id) AS tags
        FROM (SELECT DISTINCT path FROM log_lines) p JOIN inputs i ON regexp_matches(p.path, i.pat)
        GROUP BY p.path
    ),
    kinds AS (
        SELECT l.*, c.input_type, c.tags,
            CASE WHEN c.input_type <> 'container' THEN 'plain'
                 WHEN regexp_matches(l.raw, '^(\S+) (stdout|stderr) ([FP]) (.*)$', 's')
                      AND try_cast(regexp_extract(l.raw, '^(\S+) ', 1) AS TIMESTAMPTZ) IS NOT NULL THEN 'cri'
                 WHEN starts_with(l.raw, '{') AND json_valid(l.raw)
                      AND json_type(l.raw) = 'OBJECT'
                      AND (l.raw ->> 'log') IS NOT NULL
                      AND try_cast(l.raw ->> 'time' AS TIMESTAMPTZ) IS NOT NULL THEN 'docker'
            END AS kind
        FROM log_lines l JOIN chosen c USING (path)
    ),
    lines AS (
        SELECT path, "offset",
            CASE kind WHEN 'cri' THEN try_cast(regexp_extract(raw, '^(\S+) ', 1) AS TIMESTAMPTZ)
                      WHEN 'docker' THEN try_cast(raw ->> 'time' AS TIMESTAMPTZ)
                      ELSE read_at END AS ts,
            CASE kind WHEN 'cri' THEN regexp_extract(raw, '^\S+ (stdout|stderr) ', 1)
                      WHEN 'docker' THEN raw ->> 'stream' END AS stream,
            kind = 'cri' AND regexp_extract(raw, '^\S+ \S+ ([FP]) ', 1) = 'P' AS partial,
            CASE kind WHEN 'cri' THEN regexp_extract(raw, '^\S+ \S+ [FP] (.*)$', 1, 's')
                      WHEN 'docker' THEN regexp_replace(raw ->> 'log', '\n$', '')
                      ELSE raw END AS message,
            tags
        FROM kinds WHERE kind IS NOT NULL
    ),
    pfiles AS (SELECT DISTINCT path FROM lines WHERE partial),
    inv AS (
        SELECT DISTINCT ON (path, "offset", partial) * FROM lines WHERE path IN (SELECT path FROM pfiles)
    ),
    ends AS (
        SELECT *, min(CASE WHEN NOT partial THEN "offset" END) OVER (
            PARTITION BY path ORDER BY "offset" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS end_offset
        FROM inv
    ),
    run_ends AS (SELECT DISTINCT path, end_offset AS "offset" FROM ends WHERE partial AND end_offset IS NOT NULL),
    pieces AS (
        SELECT path, coalesce(end_offset, -1) AS end_key, "offset", ts, stream, message, tags
        FROM ends WHERE partial
        UNION ALL
        SELECT DISTINCT ON (l.path, l."offset") l.path, l."offset", l."offset", l.ts, l.stream, l.message, l.tags
        FROM lines l JOIN run_ends e ON e.path = l.path AND e."offset" = l."offset"
        WHERE NOT l.partial
    ),
    joined AS (
        SELECT path, min("offset") AS "offset", arg_min(ts, "offset") AS ts, arg_min(stream, "offset") AS stream,
            string_agg(message, '' ORDER BY "offset") AS message, arg_min(tags, "offset") AS tags
        FROM pieces GROUP BY path, end_key
    ),
    events AS (
        SELECT path, "offset", ts, stream, message, tags FROM lines l
        WHERE NOT partial AND NOT EXISTS (
            SELECT 1 FROM run_ends e WHERE e.path = l.path AND e."offset" = l."offset")
        UNION ALL
        SELECT path, "offset", ts, stream, message, tags FROM joined
    ),
    enriched AS (
        SELECT e.*, CASE WHEN regexp_matches(e.path, '^/var/log/containers/.*-([0-9a-f]{64})\.log$')
                         THEN regexp_extract(e.path, '^/var/log/containers/.*-([0-9a-f]{64})\.log$', 1) END AS container_id
        FROM events e
    )
    SELECT e.path, e."offset", e.ts, e.stream, e.message, e.tags, e.container_id, p.pod, p.namespace, p.node
    FROM enriched e LEFT JOIN pods p ON p.container_id = e.container_id
),
parsed AS (
    SELECT ev.*,
        coalesce(list_contains(tags, 'kubernetes-container'), false) AS tagged,
        coalesce(list_contains(tags, 'kubernetes-container'), false)
            AND coalesce(regexp_matches(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 's'), false) AS matched
    FROM ev
)
SELECT path, "offset", ts,
    CASE WHEN matched THEN NULL ELSE message END AS message,
    CASE WHEN tagged AND NOT matched THEN list_append(coalesce(tags, []), '_grokparsefailure') ELSE tags END AS tags,
    pod, namespace, node,
    CASE WHEN tagged AND NOT matched THEN NULL ELSE ts END AS received_at,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 2, 's') END AS log_caller,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 3, 's') END AS log_level,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 4, 's') END AS log_name,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 5, 's') END AS log_index,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 6, 's') END AS log_component,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 7, 's') END AS log_file,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 8, 's') END AS log_group,
    CASE WHEN matched THEN regexp_extract(message, '(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?) caller=(\S+) level=(INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) name=(\S+) index=([+-]?\d+) component=\"(.*?)\" file=(\S+) group=(\S+) msg=\"(.*)\"', 9, 's') END AS log_message,
    CASE WHEN tagged THEN 'logstash_' || tags[1] || '_' || strftime(ts AT TIME ZONE 'UTC', '%Y.%m.%d')
         ELSE 'logstash_default_' || strftime(ts AT TIME ZONE 'UTC', '%Y.%m.%d') END AS index_name
FROM parsed
