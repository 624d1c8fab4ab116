"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives the executors that computed it, cuts the lineage of iterative jobs, and gives
the planner a true size.
"""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources.filesystem import WorkFolder, size_in_bytes

_scope: ContextVar[WorkFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors. It is only cleaned up if created in a ``scratch_scope``."""
    scope = _scope.get()
    parent_dir = scope.path if scope else f"{_shared_folder(spark)}/meteolake"
    return f"{parent_dir}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in a ``with`` block on exit. Consume or save results before then."""
    scratch_dir = WorkFolder(spark, _shared_folder(spark), "meteolake")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, so they are computed only once."""
    return store(rows, scratch_path(rows.sparkSession, label))


def materialize_with_size(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table along with its size in bytes.

    Compression and dictionary encoding are disabled, so the table cannot be much larger in memory than on disk.
    """
    path = scratch_path(rows.sparkSession, label)
    materialized_df = store(
        rows, path, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return materialized_df, size_in_bytes(rows.sparkSession, path)


def store(
    rows: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return that table."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="meteolake-"))
    return context.getCheckpointDir()
