"""Topic messages as a table: decode versioned JSON records into the newest record schema.

Older record versions are read with the newest schema: fields it dropped
vanish and fields it added are null when absent.  Redelivered messages (same
topic, partition and offset) count once; tombstones and values that are not a
JSON object go to quarantine instead of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_KEY = ["topic", "partition", "offset"]

# Newest upload-notice record: field name and Spark type, in order.
UPLOAD_NOTICE_FIELDS = [("bucket", "string"), ("object", "string"), ("uploader", "string"),
                        ("size_bytes", "bigint")]


def json_object(value: Column) -> Column:
    """The fields of a binary value that is one JSON object in UTF-8, as a map of variants; else null."""
    text = value.cast("string")
    # In brackets, so that text after the object makes it unreadable.
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string, variant>>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.is_valid_utf8(text) & (F.size(found) == 1), F.get(found, F.lit(0)))


def fields_of(document: Column) -> Column:
    """The fields of a JSON object as entries; of a repeated field the last value counts, as JSON readers have it."""
    entries = F.map_entries(document)
    return F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))


def _parsed(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_fields", fields_of(json_object(F.col("value"))))


def align_schema(messages: DataFrame, fields=UPLOAD_NOTICE_FIELDS) -> DataFrame:
    """Decode message values into ``fields``; one row per distinct message, quarantine excluded."""
    p = _parsed(messages.dropDuplicates(MESSAGE_KEY)).filter("_fields is not null")

    def field(name: str, kind: str) -> Column:
        own = F.get(F.filter("_fields", lambda e: e["key"] == name), F.lit(0))
        return F.try_variant_get(own["value"], "$", kind).alias(name)

    return p.select(
        "topic", "partition", "offset", "publish_time",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key_text"),
        "schema_version", *(field(*f) for f in fields))


#: Names of JSON types by the types of variants.
JSON_TYPES = [("STRING", "string"), ("BOOLEAN", "boolean"), ("OBJECT", "object"), ("ARRAY", "array")]


def record_schemas(messages: DataFrame) -> DataFrame:
    """The schema of every record version: ``topic``, ``schema_version``, ``field``, ``required``, ``types``.

    A field is required if every object of the version has it with a value.  One
    row without a ``field`` stands for each version.
    """
    kind = F.schema_of_variant(F.col("e.value"))
    name = F.when(F.col("e.value").isNull() | (kind == "VOID"), F.lit(None))
    for start, json_type in JSON_TYPES:
        name = name.when(kind.startswith(start), json_type)
    # One more entry for each object counts the objects.
    nothing = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("variant").alias("value")))
    entries = _parsed(messages).where("_fields is not null").select(
        "topic", "schema_version", F.explode(F.concat("_fields", nothing)).alias("e")).select(
        "topic", "schema_version", F.col("e.key").alias("field"), name.otherwise("number").alias("type"))
    counted = entries.groupBy("topic", "schema_version", "field").agg(
        F.count("*").alias("n"), F.count("type").alias("given"), F.collect_set("type").alias("types"))
    objects = counted.where("field is null").select("topic", "schema_version", F.col("n").alias("objects"))
    return counted.join(objects, ["topic", "schema_version"]).select(
        "topic", "schema_version", "field", (F.col("given") == F.col("objects")).alias("required"), "types")


def compatibility(schemas: DataFrame) -> DataFrame:
    """Whether each version of a topic's records can read what each other version wrote, and which fields prevent it.

    A field blocks if the reader requires it and the writer does not, or if the
    writer gives it a type that the reader does not know.  Removed fields and
    added optional ones never block.
    """
    versions = schemas.where("field is null").select("topic", "schema_version")
    pairs = versions.withColumnRenamed("schema_version", "reader_version").join(
        versions.withColumnRenamed("schema_version", "writer_version"), "topic").where("reader_version != writer_version")
    read = schemas.where("field is not null").withColumnsRenamed(
        {"schema_version": "reader_version", "required": "needed", "types": "known"})
    written = schemas.where("field is not null").withColumnRenamed("schema_version", "writer_version")
    unknown = (F.size("known") > 0) & (F.size(F.array_except("types", "known")) > 0)
    blocks = (F.col("needed") & ~F.coalesce("required", F.lit(False))) | F.coalesce(unknown, F.lit(False))
    keys = ["topic", "reader_version", "writer_version"]
    blocking = pairs.join(read, ["topic", "reader_version"]).join(
        written, ["topic", "writer_version", "field"], "left").where(blocks).groupBy(*keys).agg(
        F.array_join(F.array_sort(F.collect_list("field")), ",").alias("blocked_by"))
    return pairs.join(blocking, keys, "left").select(*keys, F.col("blocked_by").isNull().alias("compatible"), "blocked_by")


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are tombstones or whose value is not a JSON object, with the reason."""
    p = _parsed(messages.dropDuplicates(MESSAGE_KEY)).filter("_fields is null")
    reason = F.when(F.col("value").isNull(), "tombstone").otherwise("not a JSON object")
    return p.select(*MESSAGE_KEY, "publish_time", "value", reason.alias("reason"))


def messages_as_table(messages: DataFrame, view: str, fields=UPLOAD_NOTICE_FIELDS) -> DataFrame:
    """Decode messages and register them as a temporary view named ``view``."""
    table = align_schema(messages, fields)
    table.createOrReplaceTempView(view)
    return table
