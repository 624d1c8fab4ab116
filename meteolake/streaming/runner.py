"""Helpers for running streaming queries with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from meteolake.session import (
    bulk_file_listing,
    setting,
    shuffle_partitions,
    parallel_writes,
)
from meteolake.sources.scratch import scratch_path
from meteolake.sources.tables import MergeTable

Transform = Callable[[DataFrame], DataFrame]


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Run a stream until the available data is processed or, with a trigger interval ``every``, until stopped.

    ``num_partitions`` sets the number of shuffle partitions, and hence state stores. It defaults to the session's.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with bulk_file_listing(spark), parallel_writes(spark):
        with setting(
            spark,
            "spark.sql.shuffle.partitions",
            str(num_partitions or shuffle_partitions(spark)),
        ):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
    # The query copies the config on start, so the session settings can be restored before waiting.
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint: str,
    every: str | None = None,
    num_partitions: int | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and a batch name that is stable across replays."""

    def process_named_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_named_batch)
    run_stream(stream.sparkSession, writer, checkpoint, every, num_partitions)


def run_periodically(
    spark: SparkSession, job: Callable[[], None], every: str | None = None
) -> None:
    """Run ``job`` once, or on the streaming trigger interval ``every`` until stopped. It must track its own progress."""
    if every:
        rate_stream = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        for_each_batch(
            rate_stream, lambda *_: job(), scratch_path(spark, "ticks"), every
        )
    else:
        job()


def aggregate_into_table(
    stream: DataFrame,
    aggregate_batch: Transform,
    combine: Transform,
    partition_column: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> DataFrame:
    """Incrementally aggregate a stream into a table, and return that table.

    ``aggregate_batch`` reduces a micro-batch to partial aggregates in the table's schema, and ``combine``
    merges them with the existing rows. Spark cannot evict state without a watermark, and a watermark drops
    late rows, so the table holds the state instead. Each batch reads and rewrites only the affected partitions.
    """
    table = MergeTable(
        stream.sparkSession, path, aggregate_batch(stream).schema, [partition_column]
    )
    for_each_batch(
        stream,
        lambda batch, name: table.merge(aggregate_batch(batch), combine, name),
        checkpoint,
        every,
    )
    return table.read()
