"""The raw layer: JSON documents as received from the providers."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from meteolake.functions.json_text import (
    ALLOW_DUPLICATE_KEYS_CONF,
    STRICT_JSON_OPTIONS,
    exceeds_parser_limits,
    parse_json_documents,
    parse_json_objects,
)
from meteolake.session import bulk_file_listing, bulk_file_reads, setting

log = logging.getLogger(__name__)

_PARSE_MODES = ("PERMISSIVE", "DROPMALFORMED", "FAILFAST")
_BYTE_ORDER_MARK = "\ufeff"

# JSON has no NaN or infinity, so write_raw serializes them as strings, which must be read back as numbers.
_RAW_JSON_OPTIONS = STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": "true"}

# File extensions that Spark's text reader decompresses.
_COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
# Maps variant types to JSON reader types. The reader can read any JSON value as a string.
_READER_TYPES = {
    "OBJECT": "STRUCT",
    "DECIMAL": "DOUBLE",
    "VARIANT": "STRING",
    "VOID": "STRING",
}


class EmptyInputError(ValueError):
    """Raised when a job's input is empty, to avoid overwriting a table with no data."""


def is_empty(df: DataFrame) -> bool:
    """Return whether ``df`` is empty. Unlike ``DataFrame.isEmpty``, this does not launch a task per input split."""
    return not df.select().take(1)


def require_rows(df: DataFrame, input_name: str = "the input") -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` if it is empty. The check stops at the first row."""
    if is_empty(df):
        raise EmptyInputError(f"No rows in {input_name}; nothing was written.")
    return df


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Read JSON documents recursively from ``path``, inferring the schema if none is given.

    With ``multi_line``, each file holds one object or an array of objects; otherwise each line does.
    ``mode`` controls how a malformed file or line is handled: ``PERMISSIVE`` emits a row of nulls,
    ``DROPMALFORMED`` drops it, and ``FAILFAST`` raises an error.
    """
    if mode not in _PARSE_MODES:
        raise ValueError(f"mode must be one of {', '.join(_PARSE_MODES)}, not {mode!r}")
    if not multi_line:
        return spark.read.options(recursiveFileLookup=True, **STRICT_JSON_OPTIONS).json(
            path, schema=schema, mode=mode
        )
    files = read_files(spark, path)
    return decode_files(
        files, infer_schema(files) if schema is None else schema, mode=mode
    )


def read_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read UTF-8 files recursively from ``path`` as ``schemas.ARCHIVED_FILE`` rows, decompressing as needed.

    ``file_id`` is a hash of the file's path, and ``landed_at`` is its modification time. Spark skips
    zero-byte files.
    """
    with bulk_file_listing(spark):
        files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        # The text reader takes twice as long on small files, so use it only when decompression is needed.
        if not is_empty(
            files.filter(F.col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN))
        ):
            return _to_archived_files(
                spark.read.text(path, wholetext=True, recursiveFileLookup=True), "value"
            )
    return _to_archived_files(files, "content")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List files recursively as a DataFrame with a single ``path`` column, without opening them."""
    with bulk_file_listing(spark):
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            "path"
        )


def decode_files(
    files: DataFrame,
    schema: StructType,
    keep: Sequence[str] = (),
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Parse each file's ``content`` into one row per document, with the passthrough columns in ``keep`` first.

    Parsing is all-or-nothing per file. Spark's multi-line reader would instead return partial results
    for a corrupt file, and silently ignore anything after a file's first JSON value.
    """
    return _explode_documents(
        files.withColumn("documents", parse_json_documents(F.col("content"), schema)),
        schema,
        keep,
        mode,
    )


@contextmanager
def decoded_for_loading(
    files: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Parse files like ``decode_files``, as a context manager. The first action must read all the documents.

    On exit, logs a warning if any files were complete but exceeded the limits of Spark's parser.
    """
    rejected_file = F.when(
        F.isnull("documents") & exceeds_parser_limits(F.col("content")),
        F.col("file_name"),
    )
    parsed_df = files.withColumn(
        "documents", parse_json_documents(F.col("content"), schema)
    )
    observation = Observation()
    flagged_df = parsed_df.select(*keep, "documents", rejected_file.alias("refused"))
    metrics = F.count("refused"), F.min("refused")
    with bulk_file_reads(files.sparkSession):
        yield _explode_documents(
            flagged_df.observe(observation, *metrics), schema, keep, "PERMISSIVE"
        )
        try:
            rejected_count, sample_file = observation.get.values()
        except Py4JJavaError:
            # Spark discards observed metrics when a plan turns out to be empty, so recompute them.
            rejected_count, sample_file = flagged_df.agg(*metrics).first()
    if rejected_count:
        log.warning(
            "%d files, such as %s, are beyond the limits of the parser and load as malformed.",
            rejected_count,
            sample_file,
        )


def infer_schema(files: DataFrame) -> StructType:
    """Infer the document schema from the ``content`` of all well-formed files in one distributed pass.

    Fields with mixed types become strings. Spark's path-based inference for multi-line files copies
    the full path list once per file, making it quadratic in the number of files.
    """
    with setting(files.sparkSession, *ALLOW_DUPLICATE_KEYS_CONF), bulk_file_reads(
        files.sparkSession
    ):
        documents = files.select(
            F.explode(parse_json_objects(F.col("content"))).alias("document")
        )
        (variant_schema,) = documents.agg(F.schema_of_variant_agg("document")).first()
    if not variant_schema.startswith("OBJECT"):
        return StructType()
    token_pattern = rf"`[^`]*`|\w+:|({'|'.join(_READER_TYPES)})(?:\(.*?\))?"
    return DataType.fromDDL(
        re.sub(
            token_pattern,
            lambda match: _READER_TYPES.get(match[1], match[0]),
            variant_schema,
        )
    )


def write_raw(documents: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write parsed documents as JSON Lines, preserving nested structure and null fields."""
    documents.write.json(
        path,
        mode=mode,
        ignoreNullFields=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )


def read_raw(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read documents written by ``write_raw``. All values round-trip unchanged."""
    with bulk_file_listing(spark):
        return spark.read.options(**_RAW_JSON_OPTIONS).json(path, schema=schema)


def write_lines(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with the single text column of ``lines``, uncompressed to keep the files splittable."""
    lines.write.mode("overwrite").partitionBy(*partition_by).text(path)


def _explode_documents(
    parsed_df: DataFrame, schema: StructType, keep: Sequence[str], mode: str
) -> DataFrame:
    documents = F.col("documents")
    if mode == "PERMISSIVE":
        documents = F.coalesce(documents, F.array(F.lit(None).cast(schema)))
    elif mode == "FAILFAST":
        documents = F.coalesce(
            documents, F.raise_error(F.concat(F.lit("Malformed JSON: "), "file_name"))
        )
    else:
        # Exploding the bare column would make Spark infer a filter on it and parse each file twice.
        documents = F.coalesce(documents, F.array())
    return parsed_df.select(*keep, F.explode(documents).alias("document")).select(
        *keep, "document.*"
    )


def _to_archived_files(files: DataFrame, content_col: str) -> DataFrame:
    content = F.ltrim(F.col(content_col).cast("string"), F.lit(_BYTE_ORDER_MARK))
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        "_metadata.file_name",
        F.col("_metadata.file_modification_time").alias("landed_at"),
        content.alias("content"),
    )
