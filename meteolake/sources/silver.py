"""The silver layer: typed, Snappy-compressed Parquet, partitioned by city and day by default."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake import schemas
from meteolake.columns import CITY, CITY_DAY, DAY
from meteolake.session import (
    bulk_file_listing,
    is_partition_coalescing_enabled,
    setting,
    shuffle_partitions,
    parallel_writes,
)
from meteolake.sources import filesystem
from meteolake.sources.folders import NULL_PARTITION, scan_folders
from meteolake.sources.local_disk import many_files_options
from meteolake.sources.scratch import materialize

# Optional column that assigns each row to an output file within its partition. Dropped before writing.
FILE_SLOT = "_file_slot"

# City names that are unsafe as directory names are replaced by a digest; this data column holds the original.
FULL_NAME = "ciudad_completa"

_DIGEST_PREFIX = "sha256-"
_MAX_FOLDER_NAME_LENGTH = 255
# Characters that Spark percent-encodes in directory names, taking three bytes each.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""
# Names that Spark treats as null or hidden, that file systems reject, or that could collide with a digest.
_RESERVED_NAME_PATTERN = rf"^{NULL_PARTITION}\z|\._COPYING_\z|\x00|^{_DIGEST_PREFIX}"

# Tables partitioned by city use Parquet page checksums instead of checksum sidecar files.
_PAGE_CHECKSUM_OPTIONS = {
    "parquet.page.write-checksum.enabled": "true",
    "parquet.page.verify-checksum.enabled": "true",
}
# By default Parquet allocates 64 KB per page and 1 MB per file, but most city-day partitions are only a few KB.
_SMALL_BUFFER_OPTIONS = {"io.file.buffer.size": "4096", "parquet.page.size": "131072"}

_OPEN_FILES_PER_TASK = 8
_MAX_GLOB_DAYS = 366
_FINE_PARTITIONS = 2000
_WEEK = "_week"


def read_silver(
    spark: SparkSession,
    path: str,
    schema: StructType = schemas.SILVER,
    partition_globs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table with the types and column order of ``schema``, optionally limited to ``partition_globs``.

    Without an explicit schema, Spark would infer partition column types and read a city named ``007`` as 7.
    """
    digest_globs = (
        f"{path}/{CITY}={_DIGEST_PREFIX}*",
        f"{path}/{DAY}=*/{CITY}={_DIGEST_PREFIX}*",
    )
    if CITY in schema.names and any(
        filesystem.glob_exists(spark, pattern) for pattern in digest_globs
    ):
        return with_full_names(
            read_as_stored(spark, path, stored_schema(schema), partition_globs)
        )
    return read_as_stored(spark, path, schema, partition_globs)


def read_as_stored(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_globs: Sequence[str] | None = None,
) -> DataFrame:
    """Read a table like ``read_silver``, but without restoring hashed city names."""
    return read_with_metadata(spark, path, schema, partition_globs).select(
        *schema.names
    )


def read_with_metadata(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_globs: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table like ``read_as_stored``, in any file format, keeping the ``_metadata`` column selectable."""
    reader, paths = spark.read.format(fmt), [path]
    if partition_globs is not None:
        reader = reader.option("basePath", path)
        paths = [f"{path}/{pattern}" for pattern in partition_globs]
    with bulk_file_listing(spark):
        if partition_cols := _get_city_partition_columns(spark, path):
            return scan_folders(
                reader.options(**_PAGE_CHECKSUM_OPTIONS), paths, schema, partition_cols
            )
        return reader.load(paths, schema=schema).select(*schema.names)


def stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a stored table's data and partition columns."""
    partition_cols = _get_city_partition_columns(spark, path)
    with bulk_file_listing(spark):
        return [
            *spark.read.parquet(path, recursiveFileLookup=bool(partition_cols)).columns,
            *partition_cols,
        ]


def stored_schema(schema: StructType) -> StructType:
    """Return the storage schema of a table partitioned by city: ``schema`` plus the ``FULL_NAME`` column."""
    return schemas.struct(
        **{field.name: field.dataType for field in schema} | {FULL_NAME: schemas.STRING}
    )


def with_full_names(stored_df: DataFrame) -> DataFrame:
    """Restore the original city names where the partition value is a digest."""
    return stored_df.withColumn(CITY, F.coalesce(FULL_NAME, CITY)).drop(FULL_NAME)


def read_silver_days(
    spark: SparkSession,
    path: str,
    start_date: date,
    end_date: date,
    schema: StructType = schemas.SILVER,
) -> DataFrame:
    """Read the rows from ``start_date`` to ``end_date`` inclusive, pruning all other date partitions.

    For ranges of up to a year, files outside the range are not even listed. Listing dominates the cost
    of a short scan on a table partitioned by city and day.
    """
    num_days = (end_date - start_date).days + 1
    if 0 < num_days <= _MAX_GLOB_DAYS and not is_stream_sink(spark, path):
        dates = ",".join(
            str(start_date + timedelta(offset)) for offset in range(num_days)
        )
        try:
            return read_silver(spark, path, schema, [f"{CITY}=*/{DAY}={{{dates}}}"])
        except AnalysisException as error:
            # The glob matches nothing if the table has none of these dates or is partitioned differently.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return read_silver(spark, path, schema).filter(
        F.col(DAY).between(start_date, end_date)
    )


def is_stream_sink(spark: SparkSession, path: str) -> bool:
    """Return whether the table is a streaming sink, whose files come from its metadata log rather than a listing."""
    return filesystem.exists(spark, f"{path}/_spark_metadata")


def get_partition_columns(
    spark: SparkSession, path: str, default: Sequence[str]
) -> list[str]:
    """Return a table's partition columns, or ``default`` if it has no data files yet."""
    path_parts = filesystem.find_data_file(spark, path)
    return (
        [dir_name.partition("=")[0] for dir_name in path_parts[:-1]]
        if path_parts
        else list(default)
    )


def write_silver(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = CITY_DAY,
    is_stored: bool = False,
) -> None:
    """Overwrite the whole table. If computing ``rows`` fails, any existing table is left intact.

    To ensure this, the rows are staged in a scratch table, unless ``is_stored`` marks them as already materialized.
    """
    rows = rows if is_stored else _materialize_before_overwrite(rows, path)
    _write(rows, path, partition_by, "overwrite", partitionOverwriteMode="static")


def write_silver_by_day(rows: DataFrame, path: str) -> None:
    """Overwrite the whole table, partitioned by day only. This suits many cities with few readings each.

    Each file is sorted by city, so a city filter can skip most of it.
    """
    _write(
        _materialize_before_overwrite(rows, path),
        path,
        [DAY],
        "overwrite",
        sort_by=[CITY],
        partitionOverwriteMode="static",
    )


def append_silver(
    rows: DataFrame, path: str, partition_by: Sequence[str] = CITY_DAY
) -> None:
    """Append rows to the table."""
    _write(rows, path, partition_by, "append")


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str] = CITY_DAY
) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    _write(rows, path, partition_by, "overwrite", partitionOverwriteMode="dynamic")


def write_split(rows: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite ``path`` with one table per value of a low-cardinality column, in one pass and one commit.

    Each task keeps a writer open per value of ``partition_col``, which avoids both a shuffle and a sort.
    """
    with setting(
        rows.sparkSession,
        "spark.sql.maxConcurrentOutputFileWriters",
        str(_OPEN_FILES_PER_TASK),
    ):
        rows.write.options(partitionOverwriteMode="static").parquet(
            path, mode="overwrite", partitionBy=partition_col
        )


def repartition_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by output partition to reduce the file count. Large partitions span several tasks."""
    if FILE_SLOT in rows.columns:
        return rows.repartition(*partition_by, FILE_SLOT).drop(FILE_SLOT)
    if tuple(partition_by) == CITY_DAY:
        return _repartition_by_city_and_week(rows)
    return rows.hint("rebalance", *partition_by)


def _repartition_by_city_and_week(rows: DataFrame) -> DataFrame:
    """Rebalance by city and week, since each task creates its own city directory and the commit merges them serially.

    When AQE splits a skewed shuffle partition, each of its output directories gets one file per split. Starting
    from many small partitions that are then coalesced limits splitting to high-volume cities.
    """
    spark = rows.sparkSession
    num_partitions = max(
        shuffle_partitions(spark),
        _FINE_PARTITIONS if is_partition_coalescing_enabled(spark) else 1,
    )
    return (
        rows.withColumn(_WEEK, F.trunc(DAY, "week"))
        .hint("rebalance", num_partitions, CITY, _WEEK)
        .drop(_WEEK)
    )


def _get_city_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the partition columns of a batch table partitioned by city (unbounded directory count), else ``[]``."""
    if not filesystem.exists(spark, path) or is_stream_sink(spark, path):
        return []
    dir_names = filesystem.find_data_file(spark, path)[:-1]
    partition_cols = [dir_name.partition("=")[0] for dir_name in dir_names]
    return (
        partition_cols
        if CITY in partition_cols and all("=" in dir_name for dir_name in dir_names)
        else []
    )


def _materialize_before_overwrite(rows: DataFrame, path: str) -> DataFrame:
    # Spark clears the target directory before it reads any input.
    return (
        materialize(rows, "replacement")
        if filesystem.exists(rows.sparkSession, path)
        else rows
    )


def _with_safe_partition_values(rows: DataFrame) -> DataFrame:
    digest = F.concat(F.lit(_DIGEST_PREFIX), F.sha2(FULL_NAME, 256))
    full_name_df = rows.withColumn(
        FULL_NAME, F.when(_is_unsafe_partition_value(F.col(CITY)), F.col(CITY))
    )
    return full_name_df.withColumn(CITY, F.coalesce(digest, CITY))


def _is_unsafe_partition_value(city: Column) -> Column:
    num_bytes = F.octet_length(city)
    max_bytes = _MAX_FOLDER_NAME_LENGTH - len(f"{CITY}=")
    is_too_long = (3 * num_bytes > max_bytes) & (
        num_bytes + 2 * F.regexp_count(city, F.lit(_ESCAPED_CHARS_PATTERN)) > max_bytes
    )
    return is_too_long | city.rlike(_RESERVED_NAME_PATTERN) | ~F.is_valid_utf8(city)


def _write(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    sort_by: Sequence[str] = (),
    **options: str,
) -> None:
    if CITY in partition_by and FULL_NAME not in rows.columns:
        rows = _with_safe_partition_values(rows)
    if CITY in partition_by:
        options |= (
            many_files_options(rows.sparkSession)
            | _PAGE_CHECKSUM_OPTIONS
            | _SMALL_BUFFER_OPTIONS
        )
    output_df = repartition_for_write(rows, partition_by)
    if sort_by:
        output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
    with parallel_writes(rows.sparkSession):
        output_df.write.options(**options).partitionBy(*partition_by).parquet(
            path, mode=mode, compression="snappy"
        )
