"""Spark session helpers. The library works with any session; the defaults here are tuned for its CLI."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "meteolake",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(conf or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism. By default Spark launches one task per path, up to 10,000."""
    return setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(shuffle_partitions(spark)),
    )


def bulk_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack more small files into each task. Spark's default 4 MB open cost is far too high for raw files."""
    return setting(spark, "spark.sql.files.openCostInBytes", "32k")


def parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent AQE from coalescing a small write into one task, since its cost is per directory, not per byte."""
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )


def is_partition_coalescing_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) coalesces adjacent small shuffle partitions."""
    keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in keys)
