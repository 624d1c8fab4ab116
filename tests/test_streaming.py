"""Tests that streaming jobs produce the same tables regardless of batching, input order and interruptions.

All corrupt files and response bodies are synthetic test data.
"""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import crosscheck, schemas
from meteolake.plans.compaction import compact_partitions
from meteolake.session import setting
from meteolake.sources.lake import stream_with_schema
from meteolake.sources.raw import read_raw, write_raw
from meteolake.sources.silver import read_silver
from meteolake.sources.tables import AppendTable
from meteolake.streaming import ingest, monitoring, potential, queries
from tests.support import (
    UNSAFE_PARTITION_VALUES,
    create_arrow_table,
    assert_rows_equal,
    at,
    current_document,
    list_data_files,
    delivered,
    create_dataframe,
    history_document,
    response,
    run_sql,
    write_files,
)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


def delete_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a failure between writing and committing a micro-batch."""
    last_commit = max(Path(checkpoint, "commits").glob("[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def delete_last_load_commit(checkpoint):
    """Delete the latest completion marker to simulate a failure between writing and committing a raw file load."""
    max(Path(checkpoint, "finished").glob("[0-9]*")).unlink()


def write_input_batch(directory: Path, arrow_table) -> str:
    directory.mkdir(exist_ok=True)
    pq.write_table(arrow_table, directory / f"{len(list(directory.iterdir()))}.parquet")
    return str(directory)


def ingest_responses(responses, path, checkpoint):
    return ingest.ingest_response_stream(
        responses, path, f"{path}-rejects", checkpoint
    ).drop(c.LOADED_AT)


JOBS = {
    queries.stream_response_ingest: (ingest_responses, ["api_responses"]),
    queries.stream_distinct_readings: (
        ingest.append_distinct_readings,
        ["current_docs"],
    ),
    queries.stream_latest_conditions: (
        potential.track_latest_conditions,
        ["current_docs"],
    ),
    queries.stream_daily_potential: (potential.track_daily_potential, ["readings"]),
    queries.stream_sliding_potential: (potential.track_sliding_potential, ["readings"]),
    queries.stream_prediction_match: (
        potential.match_predictions,
        ["current_docs", "readings"],
    ),
    queries.stream_reporting_sessions: (
        monitoring.track_reporting_sessions,
        ["current_docs"],
    ),
    queries.stream_fetch_health: (monitoring.watch_fetch_health, ["api_responses"]),
}


@pytest.mark.parametrize("query", JOBS)
def test_out_of_order_input_and_batch_replay_do_not_change_results(
    spark, odd_lake, tmp_path, table, checkpoint, query
):
    job, input_names = JOBS[query]
    for run_index in range(3):
        streams = []
        for name in input_names:
            arrow_table = pq.read_table(f"{odd_lake}/{name}.parquet")
            shuffled_indices = random.Random(1).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            streams.append(
                stream_with_schema(
                    spark,
                    write_input_batch(
                        tmp_path / name,
                        arrow_table.take(shuffled_indices[run_index::3]),
                    ),
                    name,
                )
            )
        result_df = job(*streams, table, checkpoint)
        if run_index == 1:
            delete_last_commit(checkpoint)
    assert_rows_equal(result_df, run_sql(odd_lake, crosscheck.load_query_sql(query)))


def test_single_run_processes_backlog_in_multiple_micro_batches(
    spark, odd_lake, tmp_path, table, checkpoint
):
    arrow_table = pq.read_table(f"{odd_lake}/readings.parquet")
    for offset in range(0, len(arrow_table), 2000):
        source_dir = write_input_batch(tmp_path / "in", arrow_table.slice(offset, 2000))
    result_df = potential.track_daily_potential(
        stream_with_schema(spark, source_dir, "readings", bytes_per_batch=1),
        table,
        checkpoint,
    )
    assert len(list(Path(checkpoint, "commits").glob("[0-9]"))) == 3
    assert_rows_equal(
        result_df,
        run_sql(odd_lake, crosscheck.load_query_sql(queries.stream_daily_potential)),
    )


def test_skewed_city_day_partition_is_written_by_multiple_tasks(
    spark, tmp_path, table, checkpoint
):
    raw_dir = str(tmp_path / "raw")
    source_dir = str(tmp_path / "deliveries")
    documents_df = (
        create_dataframe(spark, "current_docs", [current_document()])
        .withColumn(
            "doc_id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(80_000)))
        )
        .withColumn(
            "location",
            F.col("location").withField("region", F.sha2(F.hex("doc_id"), 256)),
        )
        .repartition(8)
    )
    write_raw(documents_df, raw_dir)
    documents_df.write.parquet(source_dir)
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"):
        ingest.ingest_new(spark, raw_dir, table, checkpoint, multi_line=False)
        ingest.append_distinct_readings(
            stream_with_schema(spark, source_dir, "current_docs"),
            f"{table}-2",
            f"{checkpoint}-2",
        )
    assert len(list_data_files(f"{table}-2")) > 3
    assert len(list_data_files(table)) > 3


def test_raw_files_are_ingested_into_silver_exactly_once(
    spark, tmp_path, table, checkpoint
):
    def ingest_and_list_cities():
        ingest.ingest_new(spark, raw_dir, table, checkpoint)
        return sorted(str(row[c.CITY]) for row in read_silver(spark, table).collect())

    raw_dir = write_files(tmp_path / "raw", first=[current_document("a/b 50%")] * 2)
    assert ingest_and_list_cities() == ingest_and_list_cities() == ["a/b 50%"] * 2
    initial_files = list_data_files(table)

    write_files(tmp_path / "raw" / "backlog", old=current_document("007"), cut="{")
    os.utime(tmp_path / "raw" / "backlog" / "old.json", (10**9, 10**9))
    assert ingest_and_list_cities() == ["007", "None", "a/b 50%", "a/b 50%"]
    delete_last_load_commit(checkpoint)
    assert ingest_and_list_cities() == ["007", "None", "a/b 50%", "a/b 50%"]
    assert initial_files <= list_data_files(table)

    write_files(
        tmp_path / "raw",
        **{
            "odd [1] {a,b}*%20": [
                current_document(city) for city in UNSAFE_PARTITION_VALUES
            ]
        },
    )
    assert ingest_and_list_cities() == sorted(
        ["007", "None", "a/b 50%", "a/b 50%", *UNSAFE_PARTITION_VALUES]
    )


def test_incremental_silver_can_be_compacted_after_partial_load(
    spark, tmp_path, table, checkpoint
):
    def ingest_files(**files):
        ingest.ingest_new(
            spark,
            write_files(tmp_path / "raw", **files),
            table,
            checkpoint,
            files_per_load=2,
        )

    ingest_files(a=current_document(), b=current_document(), c=current_document())
    assert len(list_data_files(table)) == 2
    ingest_files(
        d=[current_document(), current_document("Brea"), current_document("Brea")]
    )
    delete_last_load_commit(checkpoint)
    shutil.rmtree(f"{table}/ciudad=Brea")
    compact_partitions(spark, table)
    assert len(list_data_files(table)) == 1
    ingest_files(e=current_document("Cora"))
    assert_rows_equal(
        read_silver(spark, table).groupBy(c.CITY).count(),
        [("Alba", 4), ("Brea", 2), ("Cora", 1)],
    )


def test_ingest_with_trigger_interval_keeps_loading_new_files(
    spark, tmp_path, table, checkpoint
):
    raw_dir = write_files(tmp_path / "raw")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            ingest.ingest_new, spark, raw_dir, table, checkpoint, every="1 second"
        )
        try:
            for expected_loads, city in enumerate(["Alba", "Brea"], start=1):
                Path(
                    write_files(tmp_path, arriving=current_document(city)),
                    "arriving.json",
                ).rename(f"{raw_dir}/{city}")
                while (
                    len(list(Path(checkpoint).glob("finished/[0-9]*"))) < expected_loads
                ):
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(read_silver(spark, table).select(c.CITY), [("Alba",), ("Brea",)])


def test_raw_and_silver_preserve_nan_and_infinity(spark, tmp_path, table, checkpoint):
    temperatures = [float("nan"), float("inf"), float("-inf"), None]
    raw_dir = str(tmp_path / "raw")
    documents_df = create_dataframe(
        spark,
        "current_docs",
        [current_document(temperature=value) for value in temperatures],
    )
    write_raw(documents_df, raw_dir)
    ingest.ingest_new(spark, raw_dir, table, checkpoint, multi_line=False)
    assert_rows_equal(
        read_raw(spark, raw_dir, documents_df.schema).select("current.temp_c"),
        zip(temperatures),
    )
    assert_rows_equal(
        read_silver(spark, table).select(c.TEMPERATURE), zip(temperatures)
    )


def test_history_ingest_handles_schema_drift(spark, tmp_path, table, checkpoint):
    batches = [
        {
            "1": [history_document(temperature=7, conditions=["rain", "mist"])],
            "2": "[{",
        },
        {
            "3": history_document(temperature="1.005", visibility=9000),
            "4": history_document(temperature="n/a"),
        },
    ]
    for files in batches:
        ingest.ingest_new_history(
            spark, write_files(tmp_path / "raw", **files), table, checkpoint
        )
    silver_df = read_silver(spark, table, schemas.TRACED_HISTORY).select(
        "file_id", c.TEMPERATURE
    )
    assert_rows_equal(silver_df, [(1, 7.0), (1, 7.0), (3, 1.01), (4, None)])


def test_retry_after_failed_quarantine_write_stores_each_response_once(
    spark, tmp_path, table, checkpoint, monkeypatch
):
    arrow_table = create_arrow_table(
        "api_responses",
        [response(1, 200, current_document()), response(2, 500, "<html>")],
    )
    source_dir = write_input_batch(tmp_path / "in", arrow_table)
    quarantine_dir = str(tmp_path / "rejects")
    original_append = AppendTable.append

    def fail_on_quarantine_write(self, rows, load):
        if self.path == quarantine_dir:
            raise InterruptedError
        original_append(self, rows, load)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", fail_on_quarantine_write)
        ingest.ingest_response_stream(
            stream_with_schema(spark, source_dir, "api_responses"),
            table,
            quarantine_dir,
            checkpoint,
        )
    silver_df = ingest.ingest_response_stream(
        stream_with_schema(spark, source_dir, "api_responses"),
        table,
        quarantine_dir,
        checkpoint,
    )
    assert_rows_equal(silver_df.select("response_id"), [(1,)])
    assert_rows_equal(
        spark.read.parquet(quarantine_dir).select("response_id", "status", "body"),
        [(2, 500, "<html>")],
    )


def test_late_reading_merges_two_sessions_across_midnight(
    spark, tmp_path, table, checkpoint
):
    def process_batch(*timestamps):
        arrow_table = create_arrow_table(
            "current_docs",
            [
                delivered(1, "2024-03-09", current_document(time=timestamp))
                for timestamp in timestamps
            ],
        )
        stream_df = stream_with_schema(
            spark, write_input_batch(tmp_path / "in", arrow_table), "current_docs"
        )
        return monitoring.track_reporting_sessions(stream_df, table, checkpoint).drop(
            *c.PLACE
        )

    evening = "2024-03-05 20:00"
    night = "2024-03-06 02:40"
    morning = "2024-03-06 06:00:01"
    assert process_batch(evening, night, morning).count() == 3
    assert_rows_equal(
        process_batch("2024-03-05 23:20"),
        [(at(evening), at(night), 3), (at(morning), at(morning), 1)],
    )


def test_fetch_health_alert_is_logged_and_cleared_by_late_successes(
    spark, tmp_path, table, checkpoint, caplog
):
    def process_batch_and_get_alert(*responses):
        source_dir = write_input_batch(
            tmp_path / "in", create_arrow_table("api_responses", list(responses))
        )
        return (
            monitoring.watch_fetch_health(
                stream_with_schema(spark, source_dir, "api_responses"),
                table,
                checkpoint,
            )
            .first()
            .alert
        )

    assert process_batch_and_get_alert(
        response(1, 200, {}), response(2, 500), response(3, None)
    )
    assert (
        "Only 1 of 3 responses accepted in the hour from 2024-03-05 10:00:00+00:00"
        in caplog.text
    )
    assert not process_batch_and_get_alert(response(4, 200, {}))
    assert len(list(Path(checkpoint).glob("state/0/[0-9]*"))) == 2


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, tmp_path, table, checkpoint
):
    def write_input_file(city):
        arrow_table = create_arrow_table(
            "current_docs", [delivered(1, "2024-03-06", current_document(city))]
        )
        pq.write_table(arrow_table, tmp_path / "arriving")
        (tmp_path / "arriving").rename(source_dir / f"{city}.parquet")

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while not Path(checkpoint, "commits", str(batch_id)).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    source_dir = tmp_path / "in"
    source_dir.mkdir()
    stream_df = stream_with_schema(spark, str(source_dir), "current_docs")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            potential.track_latest_conditions,
            stream_df,
            table,
            checkpoint,
            every="1 second",
        )
        try:
            for batch_id, city in enumerate(["Alba", "Brea"]):
                write_input_file(city)
                wait_for_batch(batch_id)
            assert (
                spark.conf.get(
                    "spark.sql.adaptive.coalescePartitions.minPartitionSize", None
                )
                is None
            )
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(future.result().select(c.CITY), [("Alba",), ("Brea",)])
