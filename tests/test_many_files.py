"""Tests for optimizations targeting large numbers of small files and partitions. Corrupt files are synthetic."""

import re
import shutil
import stat
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.plans.compaction import compact_partitions
from meteolake.plans.gold import COMPARISON_REPORT, run_lake
from meteolake.plans.landing import ingest_responses
from meteolake.plans.silver import load_current, load_history
from meteolake.session import setting, shuffle_partitions
from meteolake.sources.folders import scan_folders
from meteolake.sources.lake import read_with_schema
from meteolake.sources.ledger import pending_loads
from meteolake.sources.silver import (
    append_silver,
    read_silver,
    read_silver_days,
    write_silver,
)
from meteolake.streaming.ingest import ingest_new
from tests.support import (
    assert_rows_equal,
    current_document,
    list_data_files,
    create_dataframe,
    history_document,
    get_query_plan,
    reading,
    response,
    write_files,
    written_plans,
)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


def discovers_partitions(plan: str) -> bool:
    """Return whether a silver scan outputs the day as a partition column, which requires full partition discovery."""
    return bool(
        re.search(
            rf"FileScan parquet \[[^\]]*{c.DAY}#.*ReadSchema: (?!.*{c.DAY})", plan
        )
    )


def count_tasks_per_stage(spark, action) -> list[int]:
    """Run an action and return the number of completed tasks in each stage."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]


def record_jvm_events(spark, output_dir, event_type: str, action) -> list:
    """Run an action under Java Flight Recorder and return the events of the given type."""
    jvm = spark._jvm
    recording = jvm.jdk.jfr.Recording()
    dump_path = jvm.java.io.File(str(output_dir / "events.jfr")).toPath()
    recording.enable(event_type)
    recording.start()
    try:
        action()
        recording.stop()
        recording.dump(dump_path)
    finally:
        recording.close()
    events = jvm.jdk.jfr.consumer.RecordingFile.readAllEvents(dump_path)
    return [events.get(i) for i in range(events.size())]


def allocated_bytes(spark) -> int:
    """Return the cumulative bytes allocated by the JVM, including short-lived allocations."""
    java_lang = spark._jvm.java.lang
    method = java_lang.Class.forName("com.sun.management.ThreadMXBean").getMethod(
        "getTotalThreadAllocatedBytes", None
    )
    return method.invoke(java_lang.management.ManagementFactory.getThreadMXBean(), None)


@pytest.fixture
def many(spark):
    """Yield a file count well above the core count, with the session configured to default to one task per file."""
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        yield 12 * max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def test_partition_values_are_parsed_from_file_paths(spark, table):
    cities = [
        "007",
        "a+b c",
        "%2B",
        "100%",
        "a/b=c",
        "no break\u0085",
        "é",
        "\U0001f327",
        "#?;&",
        None,
    ]
    rows = [reading(city) for city in cities] + [reading() | {c.DAY: None}]
    write_silver(create_dataframe(spark, "readings", rows), table)
    for stored_df in (
        read_silver(spark, table),
        read_with_schema(spark, table, "readings"),
    ):
        assert not discovers_partitions(get_query_plan(stored_df))
        assert_rows_equal(stored_df, rows)


def test_city_and_day_filters_prune_files(spark, tmp_path, table):
    rows = [
        reading(city, f"2024-03-0{day} 10:00")
        for city in ("a b", "Brea")
        for day in (5, 6)
    ]
    write_silver(create_dataframe(spark, "readings", rows), table)
    for file in {
        *tmp_path.glob("table/*=Brea/*/*.parquet"),
        *tmp_path.glob("table/*/*-06/*.parquet"),
    }:
        file.write_text("not Parquet")
    predicate = (F.col(c.CITY) == "a b") & (F.col(c.DAY) == date(2024, 3, 5))
    assert_rows_equal(read_silver(spark, table).filter(predicate), rows[:1])


def test_scan_ignores_file_in_table_root_and_rejects_file_in_city_directory(
    spark, tmp_path, table
):
    def scan():
        return scan_folders(
            spark.read.format("parquet"), [table], schemas.SILVER, c.CITY_DAY
        ).drop("_metadata")

    write_silver(create_dataframe(spark, "readings", [reading()]), table)
    file = next(tmp_path.glob("table/*/*/*.parquet"))
    shutil.copy(file, table)
    assert_rows_equal(read_silver(spark, table), [reading()])
    assert_rows_equal(scan(), [reading()])
    shutil.copy(file, file.parents[1])
    with pytest.raises(Exception, match="is not in a folder per"):
        scan().collect()


@pytest.mark.usefixtures("as_if_large")
def test_compaction_scans_input_files_once(spark, table):
    for _ in range(2):
        append_silver(create_dataframe(spark, "readings", [reading()]), table)
    with written_plans(spark) as plans:
        summary_df = compact_partitions(spark, table)
    assert not any(
        "partial_count" in plan and "FileScan parquet" in plan for plan in plans
    )
    assert not discovers_partitions(get_query_plan(summary_df))
    assert_rows_equal(
        summary_df.select("row_count", "files_before", "files_after"), [(2, 2, 1)]
    )


def test_write_creates_one_file_per_small_partition_regardless_of_table_size(
    spark, table
):
    input_df = spark.range(0, 80_000, numPartitions=8).select(
        F.sha2(F.hex("id"), 256).alias("text"),
        (F.col("id") % 100).cast("string").alias(c.CITY),
        F.lit(date(2024, 3, 5)).alias(c.DAY),
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k"):
        write_silver(input_df, table)
    assert len(list_data_files(table)) == 100


def test_load_writes_one_file_per_partition_and_checksum_detects_corruption(
    spark, tmp_path, table
):
    ingest_new(
        spark,
        write_files(tmp_path / "raw", file=current_document()),
        table,
        str(tmp_path / "progress"),
    )
    (file,) = tmp_path.glob("table/*/*/*")
    column_chunk = pq.read_metadata(file).row_group(0).column(1)
    content = bytearray(file.read_bytes())
    content[column_chunk.data_page_offset + column_chunk.total_compressed_size - 1] ^= 1
    file.write_bytes(content)
    with pytest.raises(Exception, match="CRC checksum verification failed"):
        read_silver(spark, table).collect()


def test_scan_coalesces_small_files_and_reads_large_files_in_separate_tasks(
    spark, table
):
    num_tasks = max(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    city_col = (
        F.when(F.col("id") < 3 * num_tasks, F.col("id"))
        .otherwise(-1 - F.col("id") % 2)
        .cast("string")
        .alias(c.CITY)
    )
    text_col = F.sha2(F.hex("id"), 256).alias("text")
    day_col = F.lit(date(2024, 3, 5)).alias(c.DAY)
    input_df = spark.range(12_000).select(text_col, city_col, day_col)
    write_silver(input_df, table)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4m"):
        stored_df = read_silver(spark, table, input_df.schema)
        assert stored_df.rdd.getNumPartitions() == num_tasks + 2
        assert_rows_equal(stored_df, input_df)


def test_load_reads_multiple_raw_files_per_task(spark, tmp_path, table, many):
    raw_dir = write_files(
        tmp_path / "raw", **{str(i): current_document() for i in range(many)}
    )
    assert (
        max(count_tasks_per_stage(spark, lambda: load_current(spark, raw_dir, table)))
        < many / 2
    )
    assert read_silver(spark, table).count() == many


def test_schema_inference_reads_multiple_raw_files_per_task(
    spark, tmp_path, table, many
):
    raw_dir = write_files(
        tmp_path / "raw", **{str(i): history_document() for i in range(many)}
    )
    assert (
        max(count_tasks_per_stage(spark, lambda: load_history(spark, raw_dir, table)))
        < many / 2
    )
    assert read_silver(spark, table, schemas.HISTORY_SILVER).count() == many


def test_pending_loads_computes_backlog_once(spark, tmp_path, many):
    raw_dir = write_files(tmp_path / "raw", **{str(i): {} for i in range(many)})
    pending = pending_loads(spark, raw_dir, str(tmp_path / "progress"), many // 4)
    loads = []
    assert (
        max(count_tasks_per_stage(spark, lambda: loads.append(next(pending))))
        < many / 2
    )
    assert count_tasks_per_stage(spark, lambda: loads.extend(pending)) == [1, 1, 1]
    assert [len(load.paths) for load in loads] == [many // 4] * 4
    assert [path for load in loads for path in load.paths] == sorted(
        f"file:{raw_dir}/{i}.json" for i in range(many)
    )
    assert not list(pending_loads(spark, raw_dir, str(tmp_path / "progress")))


def test_range_scan_over_many_cities_uses_few_tasks(spark, table, many):
    rows = [reading(str(i)) for i in range(many)]
    write_silver(
        create_dataframe(spark, "readings", [*rows, reading(time="2024-03-06 10:00")]),
        table,
    )
    scanned_df = read_silver_days(spark, table, date(2024, 3, 4), date(2024, 3, 5))
    assert not discovers_partitions(get_query_plan(scanned_df))
    assert len(scanned_df.inputFiles()) == many
    assert (
        max(count_tasks_per_stage(spark, lambda: assert_rows_equal(scanned_df, rows)))
        < many / 2
    )


def test_reports_on_many_cities_use_few_tasks(spark, tmp_path, table, many):
    documents_df = create_dataframe(
        spark, "current_docs", [current_document(str(i)) for i in range(many)]
    )
    predictions_df = create_dataframe(spark, "readings", [])
    gold_dir = str(tmp_path / "gold")
    reports = {}
    assert (
        max(
            count_tasks_per_stage(
                spark,
                lambda: reports.update(
                    run_lake(documents_df, predictions_df, table, gold_dir)
                ),
            )
        )
        < many / 2
    )
    assert reports[COMPARISON_REPORT].count() == many


def test_ingest_responses_writes_one_file_per_city_and_scan_uses_few_tasks(
    spark, tmp_path, table, many
):
    responses = [response(i, body=current_document(str(i))) for i in range(many)]
    assert (
        ingest_responses(
            create_dataframe(spark, "api_responses", responses),
            str(tmp_path / "raw"),
            table,
        )
        == many
    )
    assert len(list(tmp_path.glob("table/*/*/*"))) == many
    assert (
        max(count_tasks_per_stage(spark, read_silver(spark, table).collect)) < many / 2
    )


def test_write_silver_does_not_spawn_subprocess_per_partition(spark, tmp_path, table):
    rows = [
        reading(city, f"2024-03-0{day} 10:00")
        for day in (4, 5, 6, 7)
        for city in ("007", "a/é")
    ]
    readings_df = create_dataframe(
        spark, "readings", [*rows, reading() | {c.DAY: None}]
    )
    process_events = record_jvm_events(
        spark, tmp_path, "jdk.ProcessStart", lambda: write_silver(readings_df, table)
    )
    assert not [
        command
        for event in process_events
        if table in (command := event.getString("command"))
    ]
    assert_rows_equal(
        read_silver_days(spark, table, date(2024, 3, 5), date(2024, 3, 6)), rows[2:6]
    )


def test_write_applies_session_umask_and_preserves_setgid_bit(spark, tmp_path, table):
    session = spark.newSession()
    session.conf.set("fs.permissions.umask-mode", "007")
    tmp_path.chmod(0o2770)
    write_silver(create_dataframe(session, "readings", [reading()]), table)
    (file,) = tmp_path.glob("table/*/*/*")
    assert [stat.S_IMODE(path.stat().st_mode) for path in (file, file.parent)] == [
        0o660,
        0o2770,
    ]


def test_reports_parse_file_path_once_per_partition_column(spark, tmp_path, table):
    cities = ["Alba", "a+b", "100%", "a/é b", None]
    documents_df = create_dataframe(
        spark, "current_docs", [current_document(city) for city in cities]
    )
    with written_plans(spark) as plans:
        reports = run_lake(
            documents_df,
            create_dataframe(spark, "readings", []),
            table,
            str(tmp_path / "gold"),
        )
    parse_counts = [
        line.count("substring_index(substring_index(")
        for plan in plans
        for line in plan.splitlines()
    ]
    assert max(parse_counts) == len(c.CITY_DAY)
    assert_rows_equal(
        reports[COMPARISON_REPORT].select(*c.CITY_DAY),
        [(city, date(2024, 3, 5)) for city in cities],
    )


def test_ingest_responses_has_bounded_memory_allocation_per_file(
    spark, tmp_path, table
):
    # Use enough cities to amortize Spark's fixed per-task allocations, which can total 1-2 GB.
    num_cities, raw_dir = 8000, str(tmp_path / "raw")
    responses_df = create_dataframe(
        spark,
        "api_responses",
        [response(i, body=current_document(str(i))) for i in range(num_cities)],
    )
    ingest_responses(responses_df.limit(1), raw_dir, str(tmp_path / "warm-up"))
    baseline_bytes = allocated_bytes(spark)
    assert ingest_responses(responses_df, raw_dir, table) == num_cities
    assert (allocated_bytes(spark) - baseline_bytes) / num_cities < 1.5 * 2**20
    assert len(list_data_files(table)) == num_cities
