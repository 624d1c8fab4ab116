"""Scans for heavily partitioned tables, such as those partitioned by city and day.

Spark's partition discovery is single-threaded and quadratic in the number of directories. To avoid it,
these tables are listed as plain files, and partition values are parsed from each row's file path.
Filters on those values still prune non-matching files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake.session import shuffle_partitions

# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Below this size, the cost of opening a file dominates the read.
_SMALL_FILE_BYTES = 128 * 2**10
_TASKS_PER_CORE = 4


def scan_folders(
    reader: DataFrameReader,
    paths: list[str],
    schema: StructType,
    partition_cols: Sequence[str],
) -> DataFrame:
    """Read ``paths`` with ``schema`` plus ``_metadata``, parsing ``partition_cols`` from the file paths.

    Files outside the partition directories are ignored. A file at the wrong depth inside them fails the scan.
    """
    data_schema = StructType(
        [field for field in schema if field.name not in partition_cols]
    )
    df = reader.load(paths, schema=data_schema, recursiveFileLookup=True).select(
        "*", "_metadata"
    )
    df = _coalesce_small_files(
        df.filter(F.col("_metadata.file_path").contains(f"/{partition_cols[0]}="))
    )
    # Extract directory names in a separate projection, or Spark would re-parse the path for every reference.
    dir_names = {
        name: _partition_folder_name(name, partition_cols)
        for name in partition_cols
        if name in schema.names
    }
    partition_values = {
        name: _partition_value(name, partition_cols).cast(schema[name].dataType)
        for name in dir_names
    }
    return (
        df.withColumns(dir_names)
        .withColumns(partition_values)
        .select(*schema.names, "_metadata")
    )


def _coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce small files into a fixed number of tasks. Spark's 4 MB open cost would pack only a few per task.

    Larger files are not coalesced, since the largest would all end up in one task. No file is opened twice.
    """
    spark = df.sparkSession
    is_small = F.col("_metadata.file_size") < _SMALL_FILE_BYTES
    num_tasks = max(
        shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return df.filter(is_small).coalesce(num_tasks).unionByName(df.filter(~is_small))


def _partition_folder_name(column: str, partition_cols: Sequence[str]) -> Column:
    levels_up = len(partition_cols) - partition_cols.index(column) + 1
    return F.substring_index(
        F.substring_index("_metadata.file_path", "/", -levels_up), "/", 1
    )


def _partition_value(column: str, partition_cols: Sequence[str]) -> Column:
    """Parse the partition value from the directory name in ``column``."""
    path = F.col("_metadata.file_path")
    dir_name = F.col(column)
    # The value is percent-encoded twice: once for the directory name and again for the URI.
    raw_value = F.substr(dir_name, F.lit(len(column) + 2))
    value = F.when(dir_name.contains("%"), _percent_decode(_percent_decode(raw_value)))
    value = value.when(dir_name != f"{column}={NULL_PARTITION}", raw_value)
    error_message = F.concat(
        path, F.lit(f" is not in a folder per {', then '.join(partition_cols)}.")
    )
    return F.when(dir_name.startswith(f"{column}="), value).otherwise(
        F.raise_error(error_message)
    )


def _percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs. Text with invalid escapes is returned unchanged."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(decoded, text)
