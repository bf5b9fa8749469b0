-- Container-tagged events whose line did not parse, counted per daily index and file.
SELECT index_name, path, count(*) AS failures
FROM (
@log_documents
)
WHERE list_contains(tags, '_grokparsefailure')
GROUP BY index_name, path
