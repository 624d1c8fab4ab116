"""Parquet tables that support idempotent appends and merges."""

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake import schemas
from meteolake.operators.joins import null_safe_join
from meteolake.sources import filesystem
from meteolake.sources.folders import NULL_PARTITION
from meteolake.sources.scratch import cached, materialize, store
from meteolake.sources.silver import (
    is_stream_sink,
    get_partition_columns,
    read_as_stored,
    replace_partitions,
    write_silver,
)

LOAD = "load"
BUCKET = "bucket"

# Default hash bucket count for new tables. With more buckets, small changes rewrite less but large ones write more files.
BUCKETS = 16


@dataclass(frozen=True)
class Partitions:
    """A set of partitions, each identified by its leading partition column values as strings joined by ``/``."""

    columns: Sequence[str]
    values: frozenset[str]

    @classmethod
    def of(cls, rows: DataFrame, *columns: str) -> "Partitions":
        """Collect the partitions of ``rows`` to the driver. Cardinality must be low, as with days or hash buckets."""
        values = (
            rows.select(*columns).distinct().select(_partition_key(columns)).collect()
        )
        return cls(columns, frozenset(value for (value,) in values))

    def holds_row(self) -> Column:
        """Return a predicate matching rows in these partitions. Filtering on it prunes all other partitions."""
        return _partition_key(self.columns).isin(*self.values)

    def among(self, folders: Sequence[str]) -> list[str]:
        """Filter a table's top-level folders to those containing any of these partitions."""
        target_folders = {
            f"{self.columns[0]}={value.rsplit('/', len(self.columns) - 1)[0]}"
            for value in self.values
        }
        return [folder for folder in folders if unquote(folder) in target_folders]


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Each named load has its own partitions, so retrying a load creates no duplicates."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()

    def read(self, only: Partitions | None = None) -> DataFrame:
        """Read the whole table or only the given partitions, including the ``load`` column."""
        schema = schemas.concat(self.schema, schemas.struct(load=schemas.STRING))
        return _read_or_empty(self.spark, self.path, schema, only)

    def append(self, rows: DataFrame, load: str) -> None:
        """Write ``rows`` under the given load name, overwriting any earlier attempt at the same load."""
        rows = rows.select(*self.schema.names)
        load = validate_name(load)
        if self.partition_by:
            replace_partitions(
                rows.withColumn(LOAD, F.lit(load)),
                self.path,
                [*self.partition_by, LOAD],
            )
        else:
            write_silver(rows, f"{self.path}/{LOAD}={load}", partition_by=())


@dataclass(frozen=True)
class MergeTable:
    """A single-writer partitioned table that is updated by reading and rewriting whole partitions.

    A partition overwrite deletes the old files before moving in the new ones, so a crash in between
    would lose data. New rows are therefore fully staged under ``_staged`` first, and the next change
    completes any interrupted overwrite. Readers see a plain Parquet directory.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self, only: Partitions | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. The result is empty before the first write."""
        return _read_or_empty(self.spark, self.path, self.schema, only)

    def merge(
        self,
        incoming: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        change: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions affected by ``incoming`` with ``combine`` applied to their existing and new rows.

        A named ``change`` is skipped if already applied, so additive aggregates are safe to replay. Without
        a name, ``combine`` itself must give the same result when rows are duplicated.

        If ``key`` is given, it must be unique in the table, and only existing rows matching an incoming key are
        passed to ``combine``. As long as those keys can be broadcast, the other rows are copied without a sort.
        """
        prepare_change(self.spark, self.path, self.partition_by)
        if change and _is_applied(self.spark, self.path, validate_name(change)):
            return
        if self._begin_as_first(change):
            _apply_change(
                combine(incoming), self.path, self.partition_by, change or uuid4().hex
            )
            return
        with touched_rows(self, incoming) as existing:
            unaffected = existing.limit(0)
            if key:
                keys = materialize(incoming.select(*key).distinct(), "keys")
                existing, unaffected = (
                    null_safe_join(existing, keys, key, how)
                    for how in ("left_semi", "left_anti")
                )
            self.rewrite(
                combine(existing.unionByName(incoming)).unionByName(unaffected), change
            )

    def rewrite(self, rows: DataFrame, change: str | None = None) -> None:
        """Overwrite the partitions present in ``rows``. Call ``prepare_change`` before computing ``rows``."""
        change = validate_name(change or uuid4().hex)
        staging_dir = filesystem.WorkFolder(self.spark, f"{self.path}/_staged", change)
        staged = store(rows, staging_dir.path)
        filesystem.touch(self.spark, f"{staging_dir.path}/_READY")
        _apply_change(staged, self.path, self.partition_by, change)
        staging_dir.remove()

    def _begin_as_first(self, change: str | None) -> bool:
        """Return whether this change is the initial write, which is often the largest and needs no staging.

        Its name is recorded so that a retry after a crash overwrites the partial output instead of merging with it.
        """
        first_change = next(
            iter(filesystem.list_children(self.spark, f"{self.path}/_first")), None
        )
        if first_change is None and not _has_data(self.spark, self.path):
            if change:
                filesystem.touch(self.spark, f"{self.path}/_first/{change}")
            return True
        if first_change is None or _is_applied(self.spark, self.path, first_change):
            return False
        if first_change != change:
            raise RuntimeError(
                f"The first change to {self.path}, {first_change!r}, was cut short. Run it again first."
            )
        return True


def with_bucket(
    rows: DataFrame, keys: Sequence[str], path: str, buckets: int = BUCKETS
) -> DataFrame:
    """Add a ``BUCKET`` column by hashing ``keys``. The table at ``path`` keeps its original bucket count."""
    spark = rows.sparkSession
    saved_counts = filesystem.list_children(spark, f"{path}/_buckets")
    if not saved_counts and not _has_data(spark, path):
        filesystem.touch(spark, f"{path}/_buckets/{buckets}")
    return rows.withColumn(
        BUCKET,
        F.pmod(F.hash(*keys), F.lit(int(saved_counts[0]) if saved_counts else buckets)),
    )


def prepare_change(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Validate that a table can be modified in place, and complete any staged rewrite left by an earlier run."""
    if not filesystem.exists(spark, path):
        return
    if is_stream_sink(spark, path):
        raise ValueError(
            f"{path} is written by a stream, whose log would not show the change."
        )
    if get_partition_columns(spark, path, default=partition_by) != list(partition_by):
        raise ValueError(
            f"{path} is not partitioned by {', then '.join(partition_by)}."
        )

    for name in filesystem.list_children(spark, f"{path}/_staged"):
        staging_dir = f"{path}/_staged/{name}"
        change = name.rpartition(".")[0]
        if filesystem.exists(spark, f"{staging_dir}/_READY") and not _is_applied(
            spark, path, change
        ):
            _apply_change(spark.read.parquet(staging_dir), path, partition_by, change)


@contextmanager
def touched_rows(
    table: AppendTable | MergeTable, incoming: DataFrame
) -> Iterator[DataFrame]:
    """Yield the existing rows in the partitions affected by ``incoming``, caching it if the table has data.

    Other partitions are not read and other top-level ones are not listed, so cost does not grow with table history.
    """
    if not _has_data(table.spark, table.path):
        yield table.read()
        return
    with cached(incoming):
        yield table.read(only=Partitions.of(incoming, *table.partition_by))


def _apply_change(
    rows: DataFrame, path: str, partition_by: Sequence[str], change: str
) -> None:
    replace_partitions(rows, path, partition_by)
    filesystem.touch(rows.sparkSession, f"{path}/_applied/{change}")


def _is_applied(spark: SparkSession, path: str, change: str) -> bool:
    return filesystem.exists(spark, f"{path}/_applied/{change}")


def _read_or_empty(
    spark: SparkSession, path: str, schema: StructType, only: Partitions | None
) -> DataFrame:
    if only is None and _has_data(spark, path):
        return read_as_stored(spark, path, schema)
    if only is not None and (
        folders := only.among(filesystem.list_children(spark, path))
    ):
        return read_as_stored(spark, path, schema, folders).filter(only.holds_row())
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).limit(0).select(*null_columns)


def _has_data(spark: SparkSession, path: str) -> bool:
    return filesystem.exists(spark, path) and bool(
        filesystem.find_data_file(spark, path)
    )


def _partition_key(columns: Sequence[str]) -> Column:
    return F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
            for column in columns
        ),
    )


def validate_name(name: str) -> str:
    """Return a load or change name, raising ``ValueError`` if it is not a valid folder name."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", name):
        raise ValueError(
            f"{name!r} cannot name a folder: use letters, digits, '-' and '_'."
        )
    return name
