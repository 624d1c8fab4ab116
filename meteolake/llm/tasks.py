"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so batches are sliced to limit memory use.
SLICE_BYTES = 2**20
SLICE_ROWS = 1024

Batches = Iterator[pa.RecordBatch]

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on local workers."""
    _configure_worker_import_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of ``text`` and the matching rows of ``extra_columns``."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(array[rows] for array in arrays))
                for rows in _iter_slices(arrays[0])
            ]
        )

    return apply_arrow_udf(apply_in_slices, return_type, text, *extra_columns)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF."""
    _configure_worker_import_path(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices bounded by ``text`` size and row count. An oversized text gets its own slice."""
    for batch in batches:
        for rows in _iter_slices(batch["text"]):
            yield batch[rows]


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            end_offsets, (end_offsets[start - 1] if start else 0) + SLICE_BYTES, "right"
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def _configure_worker_import_path(spark: SparkSession) -> None:
    """Add this library to the local workers' ``PYTHONPATH``. On a cluster, install it or use ``--py-files``."""
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])
