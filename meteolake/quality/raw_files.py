"""Audits of archived raw files."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    STRICT_JSON_OPTIONS,
    exceeds_parser_limits,
    parse_json_documents,
    parse_json_objects,
)
from meteolake.functions.nested import with_string_leaves
from meteolake.functions.times import utc_date
from meteolake.operators.joins import lookup
from meteolake.operators.normalize import CURRENT_FIELDS, current_readings
from meteolake.session import setting
from meteolake.sources.scratch import materialize

# Nesting levels flattened per pass. The feeds' documents need only one pass.
_LEVELS_PER_PASS = 4
# Maps variant types to JSON types. All unlisted variant types are numbers.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def audit_files(files: DataFrame) -> DataFrame:
    """Report each current-feed file's verdict, its row count for the empty-input check, and any file it duplicates.

    Only ``empty`` files fail that check: a ``malformed`` file counts as one all-null row, as does each
    document in a ``wrong_shape`` file. A well-formed file that exceeds Spark's parser limits loads like a
    malformed one and is marked ``too_complex``. Duplicates are detected by SHA-256 to avoid shuffling content.
    """
    # A field parsed as an empty struct is non-null if and only if it is a JSON object.
    top_level_schema = schemas.struct(
        location=schemas.struct(), current=schemas.struct()
    )

    def count_documents_with_fields(min_fields: int) -> Column:
        def has_min_fields(document: Column) -> Column:
            return (
                sum(
                    document[field].isNotNull().cast("int")
                    for field in top_level_schema.names
                )
                >= min_fields
            )

        return F.array_size(F.filter("documents", has_min_fields))

    document_count = F.array_size("documents")
    verdict = (
        F.when(document_count == 0, "empty")
        .when(
            document_count.isNull(),
            F.when(exceeds_parser_limits(F.col("content")), "too_complex").otherwise(
                "malformed"
            ),
        )
        .when(count_documents_with_fields(1) == 0, "wrong_shape")
        .otherwise("ok")
    )
    row_count = F.coalesce(document_count, F.lit(1)).cast("long")
    audited = files.withColumn(
        "documents", parse_json_documents(F.col("content"), top_level_schema)
    ).select(
        "file_id",
        verdict.alias("verdict"),
        row_count.alias("row_count"),
        (row_count > 0).alias("passes_gate"),
        F.coalesce(count_documents_with_fields(2), F.lit(0))
        .cast("long")
        .alias("complete_documents"),
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )
    audited = materialize(audited, "audited")

    by_digest = audited.filter(F.col("verdict") == "ok").groupBy("digest")
    originals = by_digest.agg(
        F.min("file_id").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    copy_of = F.when(F.col("original") != F.col("file_id"), F.col("original"))
    return lookup(audited, originals, ["digest"]).select(
        *audited.drop("digest").columns, copy_of.alias("copy_of")
    )


def find_lost_values(files: DataFrame) -> DataFrame:
    """Count the values in current-feed files that become null in silver, per landing date and column.

    The load silently converts mistyped numbers and invalid timestamps to null. An increase in ``lost``
    indicates that the provider has changed a format, and ``example`` shows an affected value.
    """
    json_documents = files.select(
        utc_date(F.col("landed_at")).alias("landed_date"),
        F.explode(parse_json_documents(F.col("content"), schemas.STRING)).alias("text"),
    )
    parsed = json_documents.select(
        "landed_date",
        F.from_json(
            "text", with_string_leaves(schemas.CURRENT_DOCUMENT), STRICT_JSON_OPTIONS
        ).alias("sent"),
        F.from_json("text", schemas.CURRENT_DOCUMENT, STRICT_JSON_OPTIONS).alias(
            "typed"
        ),
    )
    value_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"sent.{path}").alias("sent"),
            F.isnull(name).alias("is_null"),
        )
        for name, path in CURRENT_FIELDS.items()
    ]
    by_lost_value = (
        current_readings(
            parsed.select("landed_date", "sent", "typed.*"),
            keep=["landed_date", "sent"],
        )
        .select("landed_date", F.inline(F.array(*value_structs)))
        .groupBy(
            "landed_date",
            "column_name",
            F.when(F.col("is_null"), F.col("sent")).alias("lost_value"),
        )
        .agg(F.count("*").alias("rows"), F.count("sent").alias("sent"))
    )
    return by_lost_value.groupBy("landed_date", "column_name").agg(
        F.sum("rows").alias("documents"),
        F.sum("sent").alias("delivered"),
        F.sum(F.when(F.isnull("lost_value"), 0).otherwise(F.col("rows"))).alias("lost"),
        F.min("lost_value").alias("example"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """List every JSON path and type in the well-formed files, with counts and first and last landing times.

    A path with multiple types has changed type, and one first seen late is a new field. Paths join field
    names with ``.`` and mark array elements with ``[]``. A well-formed file that exceeds Spark's parser
    limits is not skipped: the job fails with an error naming the file.
    """
    content = F.col("content")
    parser_limit_error = F.raise_error(
        F.concat_ws(
            " ", "file_name", F.lit("is beyond the limits of Spark's JSON parser.")
        )
    )
    documents = F.coalesce(
        parse_json_objects(content),
        F.when(exceeds_parser_limits(content), parser_limit_error),
    )
    root_path = F.lit(None).cast("string").alias("path")
    counts_per_pass = []
    with setting(files.sparkSession, *ALLOW_DUPLICATE_KEYS_CONF):
        unexpanded = files.select(
            "file_id", "landed_at", root_path, F.explode(documents).alias("value")
        )
        while True:
            nodes = unexpanded.withColumn("kind", F.lit(None).cast("string"))
            for _ in range(_LEVELS_PER_PASS):
                nodes = _expand_nested_values(nodes)
            path_counts = nodes.filter(F.isnotnull("kind")).groupBy(
                "file_id", "landed_at", "path", "kind"
            )
            path_counts = materialize(
                path_counts.agg(
                    F.count("*").alias("values"), F.count("value").alias("closed")
                ),
                "shapes",
            )
            counts_per_pass.append(path_counts)
            if path_counts.filter("closed > 0").isEmpty():
                break
            unexpanded = materialize(
                nodes.filter(F.isnotnull("value")).drop("kind"), "containers"
            )
    return (
        reduce(DataFrame.union, counts_per_pass)
        .groupBy("path", "kind")
        .agg(
            F.sum("values").alias("occurrences"),
            F.count_distinct("file_id").alias("files"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _expand_nested_values(nodes: DataFrame) -> DataFrame:
    """Flatten one nesting level, keeping the input rows and adding a row for each child of ``value``.

    ``value`` is non-null only for objects and arrays that have not been expanded yet.
    """
    value = F.col("value")
    entries_type = "array<struct<name string, inner variant>>"
    members = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")).cast(
        entries_type
    )
    elements = F.arrays_zip(
        F.array(), F.try_variant_get(value, "$", "array<variant>")
    ).cast(entries_type)
    parent_entry = F.array(F.lit(None)).cast(entries_type)
    entries = F.coalesce(
        F.concat(parent_entry, F.coalesce(members, elements)), parent_entry
    )
    exploded = nodes.select(
        "file_id", "landed_at", "path", "kind", F.explode(entries).alias("step")
    )

    is_parent = F.isnull("step")
    path = F.col("path")
    name = F.col("step.name")
    child_path = F.when(name.isNull(), F.concat(path, F.lit("[]"))).otherwise(
        F.concat_ws(".", path, name)
    )
    child_type = F.substring_index(
        F.coalesce(F.schema_of_variant("step.inner"), F.lit("VOID")), "<", 1
    )
    json_types = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return (
        exploded.withColumn("path", F.when(is_parent, path).otherwise(child_path))
        .withColumn(
            "kind",
            F.when(is_parent, F.col("kind")).otherwise(
                F.coalesce(json_types[child_type], F.lit("number"))
            ),
        )
        .withColumn(
            "value", F.when(F.col("kind").isin("object", "array"), F.col("step.inner"))
        )
        .drop("step")
    )
