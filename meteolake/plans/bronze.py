"""Bronze layer: parse each feed's landed files into the document table used by merges and reloads.

Each feed has three tables under one root, all partitioned by load:

- ``<feed>_docs.parquet``: one row per document, with ``file_id`` and ``doc_position`` for lineage.
- ``<feed>_unreadable``: files that are blank or cannot be fully parsed, stored unchanged.
- ``<feed>_ledger``: the id and name of every ingested file. It is written last and commits the load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.json_text import is_blank, parse_json_documents
from meteolake.functions.nested import conform_to_type
from meteolake.operators.ranking import rank_overall
from meteolake.sources import filesystem
from meteolake.sources.raw import is_empty
from meteolake.sources.scratch import materialize
from meteolake.sources.tables import LOAD, AppendTable

FEED_SCHEMAS = {
    "current": schemas.CURRENT_DOCUMENT,
    "history": schemas.HISTORY_DOCUMENT,
}

_LINEAGE_SCHEMA = schemas.struct(file_id=schemas.LONG, doc_position=schemas.INT)
_LEDGER_SCHEMA = schemas.struct(
    number=schemas.LONG, file_id=schemas.LONG, file_name=schemas.STRING
)
# Exceeds the number of documents that fit in Spark's largest string, so id ranges never overlap.
_IDS_PER_FILE = 10**9

# The history temperature is the only numeric field in either feed that may arrive as a quoted string.
_QUOTED_MAIN_SCHEMA = schemas.struct(
    temp=schemas.STRING, humidity=schemas.LONG, pressure=schemas.LONG
)


def load_bronze(files: DataFrame, feed: str, root: str) -> DataFrame:
    """Append the documents of ``files`` whose ``file_id`` is not yet ingested, and return the feed's full table.

    Duplicates and documents that do not match the schema are kept, and no values are rounded or converted.
    ``doc_id`` is stable and increases across loads, and by ``file_id`` and position within a load.
    Retrying an interrupted load overwrites its partial output.
    """
    if feed not in FEED_SCHEMAS:
        raise ValueError(f"feed must be one of {', '.join(FEED_SCHEMAS)}, not {feed!r}")
    spark = files.sparkSession
    ledger = AppendTable(spark, f"{root}/{feed}_ledger", _LEDGER_SCHEMA)
    load_id = str(len(filesystem.list_children(spark, f"{ledger.path}/_finished")))
    ingested_files = ledger.read().filter(F.col(LOAD) != load_id)
    pending_files = files.select("file_id", "file_name").join(
        ingested_files, "file_id", "left_anti"
    )
    last_number = ingested_files.agg(F.max("number")).first()[0] or 0
    new_files = rank_overall(pending_files, "number", ["file_id"]).withColumn(
        "number", F.col("number") + last_number
    )
    if not is_empty(new_files):
        decoded = materialize(
            _decode_feed_files(
                files.join(new_files.drop("file_name"), "file_id"), feed
            ),
            "decoded",
        )
        documents = decoded.select(
            "*", F.posexplode("documents").alias("doc_position", "document")
        )
        doc_id = (F.col("number") * _IDS_PER_FILE + F.col("doc_position")).alias(
            "doc_id"
        )
        _documents(spark, feed, root).append(
            documents.select(doc_id, "landed_at", "document.*", *_LINEAGE_SCHEMA.names),
            load_id,
        )
        unreadable_table = AppendTable(
            spark, f"{root}/{feed}_unreadable", schemas.ARCHIVED_FILE
        )
        unreadable_table.append(decoded.filter(F.isnull("documents")), load_id)
        ledger.append(new_files, load_id)
        filesystem.touch(spark, f"{ledger.path}/_finished/{load_id}")
    return _documents(spark, feed, root).read().drop(LOAD)


def union_feeds(current: DataFrame, history: DataFrame) -> DataFrame:
    """Flatten and union both feeds' bronze documents. Columns missing from a feed are null."""

    def flatten_feed(documents: DataFrame, feed: str, **field_paths: str) -> DataFrame:
        aliased_columns = (
            F.col(path).alias(name) for name, path in field_paths.items()
        )
        return documents.select(
            F.lit(feed).alias("feed"),
            *_LINEAGE_SCHEMA.names,
            *schemas.DELIVERY.names,
            *aliased_columns,
        )

    flat_current = flatten_feed(
        current,
        "current",
        **{
            name: f"location.{name}"
            for name in ("name", "region", "country", "lat", "lon")
        },
        time_text="current.last_updated",
        temperature="current.temp_c",
        humidity="current.humidity",
        pressure="current.pressure_mb",
        condition_text="current.condition.text",
    )
    flat_history = flatten_feed(
        history,
        "history",
        name="city_name",
        lat="lat",
        lon="lon",
        time_text="dt_iso",
        temperature="main.temp",
        humidity="main.humidity",
        pressure="main.pressure",
        descriptions="weather.description",
    )
    return flat_current.unionByName(flat_history, allowMissingColumns=True)


def _documents(spark: SparkSession, feed: str, root: str) -> AppendTable:
    return AppendTable(
        spark,
        f"{root}/{feed}_docs.parquet",
        schemas.concat(schemas.DELIVERY, FEED_SCHEMAS[feed], _LINEAGE_SCHEMA),
    )


def _decode_feed_files(files: DataFrame, feed: str) -> DataFrame:
    """Parse each file into a ``documents`` array, keeping the raw content only for unreadable files."""
    target_schema = FEED_SCHEMAS[feed]
    source_schema = schemas.struct(
        **{
            field.name: _QUOTED_MAIN_SCHEMA if field.name == "main" else field.dataType
            for field in target_schema
        }
    )
    content = F.col("content")
    documents = F.transform(
        parse_json_documents(content, source_schema),
        lambda document: conform_to_type(document, source_schema, target_schema),
    )
    decoded = files.withColumn("documents", F.when(~is_blank(content), documents))
    return decoded.withColumn("content", F.when(F.isnull("documents"), content))
