"""Tracks which raw files have been loaded. Paths are stored in a table, so no process holds them all in memory."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meteolake.session import bulk_file_listing, bulk_file_reads
from meteolake.sources import filesystem
from meteolake.sources.raw import list_files

# Maximum number of raw files per load when processing a backlog.
FILES_PER_LOAD = 100_000

_NAME_FORMAT = "%Y%m%dT%H%M%S.%f"


@dataclass(frozen=True)
class Load:
    """A batch of files loaded together. If ``is_resumed`` is true, some rows may already have been written."""

    paths: list[str]
    started_at: datetime
    is_resumed: bool


def pending_loads(
    spark: SparkSession,
    raw_dir: str,
    checkpoint_dir: str,
    files_per_load: int = FILES_PER_LOAD,
) -> Iterator[Load]:
    """Yield unfinished loads from earlier runs, then new loads for the unprocessed files under ``raw_dir``.

    A load's files are recorded under ``checkpoint_dir`` before it is yielded, and it is marked finished when
    the next load is requested. An interrupted load is therefore replayed with the same files and start time.
    """
    claims_dir = f"{checkpoint_dir}/files"
    finished_dir = f"{checkpoint_dir}/finished"
    finished_ids = filesystem.list_children(spark, finished_dir)
    for load_id in sorted(
        set(filesystem.list_children(spark, claims_dir)).difference(finished_ids)
    ):
        if filesystem.exists(spark, f"{claims_dir}/{load_id}/_READY"):
            yield _resume_load(spark, claims_dir, load_id)
            filesystem.touch(spark, f"{finished_dir}/{load_id}")
            finished_ids.append(load_id)

    raw_files = list_files(spark, raw_dir)
    new_files = (
        raw_files.join(
            _read_claimed_paths(spark, claims_dir, finished_ids), "path", "left_anti"
        )
        if finished_ids
        else raw_files
    )
    # Compute the backlog once, and fetch it lazily to the driver one partition at a time.
    with bulk_file_reads(spark):
        backlog = new_files.orderBy("path").toLocalIterator()
    while paths := [path for (path,) in islice(backlog, files_per_load)]:
        started_at = datetime.now(timezone.utc)
        load_id = started_at.strftime(_NAME_FORMAT)
        spark.createDataFrame(pa.table({"path": paths})).coalesce(1).write.parquet(
            f"{claims_dir}/{load_id}"
        )
        filesystem.touch(spark, f"{claims_dir}/{load_id}/_READY")
        yield Load(_escape_glob_paths(paths), started_at, is_resumed=False)
        filesystem.touch(spark, f"{finished_dir}/{load_id}")


def _resume_load(spark: SparkSession, claims_dir: str, load_id: str) -> Load:
    paths = [
        path for (path,) in _read_claimed_paths(spark, claims_dir, [load_id]).collect()
    ]
    started_at = datetime.strptime(load_id, _NAME_FORMAT).replace(tzinfo=timezone.utc)
    return Load(_escape_glob_paths(paths), started_at, is_resumed=True)


def _read_claimed_paths(
    spark: SparkSession, claims_dir: str, load_ids: list[str]
) -> DataFrame:
    with bulk_file_listing(spark):
        return spark.read.schema("path string").parquet(
            *(f"{claims_dir}/{load_id}" for load_id in load_ids)
        )


def _escape_glob_paths(paths: list[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
