"""Read and write a tokenized corpus as binary shards, with a Parquet manifest that defines their order.

Each task attempt writes uniquely named files, and only those listed in the manifest committed by Spark are
valid. Executor loss or speculative execution therefore leaves, at worst, orphaned files.
"""

from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.arrays import lengths_to_offsets, to_binary_array
from meteolake.llm.frames import stored, sanitize_text, with_prefix_sums
from meteolake.llm.shard_format import PLANE_BITS, ShardReader, ShardWriter
from meteolake.llm.tasks import Batches, map_batches, slice_text_batches
from meteolake.llm.tokenizer import encoder_for, read_tokenizer
from meteolake.sources import filesystem

MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"

_MAX_DOCUMENTS_PER_SHARD = 2**21
_TASKS_PER_RANGE = 1024
_TOKENS_PER_BATCH = 2**20


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int | None = None,
    tokenizer: str | None = None,
    plane_bits: int = 8,
    chunk_ids: int = 2**16,
    shard_ids: int = 2**28,
    compression_level: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize documents and write them to ``path`` in ascending id order, appending ``end_id`` to each if set.

    Chunks of ``chunk_ids`` tokens are split into 1-bit or 8-bit planes and compressed with Zstandard at
    ``compression_level``. A task rolls over to a new shard after about ``shard_ids`` tokens. ``path`` must not
    already contain a manifest, and must be accessible to both Spark and PyArrow on every executor.

    Null and empty texts produce no tokens other than ``end_id``. Every row is written as a document: null ids
    sort first and duplicate ids are ordered by text. Other columns are ignored. Empty input produces an empty
    manifest.
    """
    spark = documents.sparkSession
    if plane_bits not in PLANE_BITS or chunk_ids < 1:
        raise ValueError("A plane has 1 or 8 bits, and a chunk at least one id.")
    if filesystem.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} holds token files already.")
    definition = read_tokenizer(tokenizer)
    shards_uri = _shard_dir_uri(spark, path)

    def write_shards(batches: Batches) -> Batches:
        (fs, shard_dir), partition_id = (
            FileSystem.from_uri(shards_uri),
            TaskContext.get().partitionId(),
        )
        slices = slice_text_batches(batches)
        for part, first_slice in enumerate(slices):
            filename = f"{partition_id:06}-{part:04}-{uuid4().hex}.ids"
            fs.create_dir(shard_dir)
            with fs.open_output_stream(f"{shard_dir}/{filename}") as file:
                writer = ShardWriter(file, chunk_ids, plane_bits, compression_level)
                for batch in chain([first_slice], slices):
                    ids, offsets = encoder_for(definition).encode(batch["text"], end_id)
                    writer.add(batch["id"], np.diff(offsets), ids)
                    if (
                        writer.n_tokens >= shard_ids
                        or writer.n_documents >= _MAX_DOCUMENTS_PER_SHARD
                    ):
                        break
                writer.finish()
            counts = {
                "n_tokens": [writer.n_tokens],
                "n_documents": [writer.n_documents],
            }
            yield pa.record_batch(
                {"task": [partition_id], "part": [part], "file": [filename], **counts}
            )

    texts_df = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    sorted_df = texts_df.repartitionByRange("id").sortWithinPartitions("id", "text")
    schema = (
        "task bigint, part bigint, file string, n_tokens bigint, n_documents bigint"
    )
    shards_df = stored(map_batches(sorted_df, write_shards, schema), "shards")
    manifest_df = with_prefix_sums(
        shards_df,
        [],
        F.floor(F.col("task") / _TASKS_PER_RANGE),
        ["task", "part"],
        "n_tokens",
    )
    manifest_df.select(
        "file", F.col("before").alias("start"), "n_tokens", "n_documents"
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    Token ids are little-endian unsigned 32-bit integers. Each shard is read by a separate task.
    """
    shards_uri = _shard_dir_uri(spark, path)

    def read_shards(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                yield from _documents(ShardReader(file), entry["start"])

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    partitioned_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "file")
    return map_batches(
        partitioned_df,
        read_shards,
        "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
    )


def _documents(reader: ShardReader, shard_start: int) -> Batches:
    offsets = lengths_to_offsets(reader.documents["n_tokens"].to_numpy())
    start = 0
    while start < len(reader.documents):
        stop = max(
            start + 1,
            int(offsets.searchsorted(offsets[start] + _TOKENS_PER_BATCH, "right")) - 1,
        )
        batch = reader.documents[start:stop]
        batch_offsets = offsets[start : stop + 1]
        token_ids = to_binary_array(
            reader.ids(batch_offsets[0], batch_offsets[-1]),
            batch_offsets - batch_offsets[0],
        )
        yield batch.add_column(
            1, "start", pa.array(shard_start + batch_offsets[:-1])
        ).append_column("token_ids", token_ids)
        start = stop


def _shard_dir_uri(spark: SparkSession, path: str) -> str:
    """Return the shard directory as a PyArrow URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    scheme, _, rest = filesystem.qualify_path(spark, f"{path}/shards").partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
