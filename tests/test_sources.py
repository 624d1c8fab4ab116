"""Tests for readers, writers and stored tables. All corrupt files are synthetic test data."""

import csv
import gzip
import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.session import broadcast_threshold, setting
from meteolake.sources import tables
from meteolake.sources.gold import read_report, write_report
from meteolake.sources.raw import EmptyInputError, read_json, require_rows
from meteolake.sources.scratch import materialize, materialize_with_size, scratch_scope
from meteolake.sources.silver import (
    read_silver,
    read_silver_days,
    replace_partitions,
    write_silver,
)
from meteolake.sources.tables import AppendTable, MergeTable, Partitions
from tests.support import (
    UNSAFE_PARTITION_VALUES,
    assert_rows_equal,
    current_document,
    list_data_files,
    create_dataframe,
    reading,
    to_records,
    write_files,
)

VALID_JSON = json.dumps(current_document())
NULL_ROW = {"location": None, "current": None}


def read_current(spark, directory, **options):
    return to_records(read_json(spark, directory, schemas.CURRENT_DOCUMENT, **options))


def test_read_json_accepts_single_documents_and_arrays(spark, tmp_path):
    write_files(tmp_path / "2024-03-05", lone=current_document("A") | {"unknown": 1})
    write_files(
        tmp_path,
        many=[current_document("B")] * 2,
        blank=" \n",
        none="[]",
        marked="\ufeff" + VALID_JSON,
    )
    assert sorted(
        row["location"]["name"] for row in read_current(spark, str(tmp_path))
    ) == ["A", "Alba", "B", "B"]


@pytest.mark.parametrize(
    "text",
    [
        VALID_JSON[:-1],
        f"[{VALID_JSON}, {VALID_JSON}",
        f"{VALID_JSON}\n{VALID_JSON}",
        f"{VALID_JSON} <html>",
        VALID_JSON.replace("50", "5o"),
        '{"error": 1}',
    ],
)
def test_malformed_json_or_schema_mismatch_yields_one_null_row(spark, tmp_path, text):
    assert read_current(spark, write_files(tmp_path, file=text)) == [NULL_ROW]


def test_read_json_supports_dropmalformed_and_failfast_modes(spark, tmp_path):
    input_dir = write_files(tmp_path, good=VALID_JSON, cut=VALID_JSON[:-1])
    assert read_current(spark, input_dir, mode="DROPMALFORMED") == [current_document()]
    with pytest.raises(Exception, match="Malformed JSON: cut.json"):
        read_json(spark, input_dir, schemas.CURRENT_DOCUMENT, mode="FAILFAST").collect()


def test_numeric_type_mismatch_nulls_only_affected_fields(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        file=[current_document(temperature="n/a", humidity=61.5), current_document()],
    )
    assert read_current(spark, input_dir) == [
        current_document(temperature=None, humidity=None),
        current_document(),
    ]


def test_compressed_and_plain_files_are_read_together(spark, tmp_path):
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(VALID_JSON.encode()))
    assert (
        read_current(spark, write_files(tmp_path, plain=VALID_JSON))
        == [current_document()] * 2
    )


def test_binary_files_are_treated_as_malformed(spark, tmp_path):
    (tmp_path / "noise.json").write_bytes(bytes(range(255, 0, -1)))
    (tmp_path / "cut.json").write_bytes(b"\xef\xbb")
    assert read_current(spark, str(tmp_path)) == [NULL_ROW] * 2


def test_json_lines_are_read_line_by_line(spark, tmp_path):
    assert (
        len(
            read_current(
                spark,
                write_files(tmp_path, file=f"{VALID_JSON}\n{VALID_JSON}"),
                multi_line=False,
            )
        )
        == 2
    )


def test_schema_inference_covers_all_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        early=[{"a": 1}, {"a": 2}],
        late={"a": 1.5, "b": {"c": "x"}},
        cut='{"z": ',
    )
    df = read_json(spark, input_dir)
    assert df.schema.simpleString() == "struct<a:double,b:struct<c:string>>"
    assert_rows_equal(df, [(1.0, None), (2.0, None), (1.5, {"c": "x"}), (None, None)])


def test_require_rows_rejects_only_empty_input(spark):
    assert require_rows(spark.range(1)).count() == 1
    with pytest.raises(EmptyInputError):
        require_rows(spark.range(0))


@pytest.mark.parametrize(
    "cities",
    [
        ["007", "0140"],
        ["a/b c", "50%", "%41", "k=v ", "_x", "..", "Ёлка", "*?[{", None],
    ],
)
def test_city_names_round_trip_as_partition_values(spark, tmp_path, cities):
    df = create_dataframe(spark, "readings", [reading(city) for city in cities])
    write_silver(df, str(tmp_path))
    assert_rows_equal(read_silver(spark, str(tmp_path)), df)
    assert all(name.endswith(".snappy.parquet") for name in list_data_files(tmp_path))


@pytest.mark.parametrize("layout", [c.CITY_DAY, c.CITY_DAY[::-1]])
def test_unsafe_partition_values_round_trip(spark, tmp_path, layout):
    df = create_dataframe(
        spark,
        "readings",
        [reading(city) for city in (*UNSAFE_PARTITION_VALUES, "Alba", "a" * 248, None)],
    )
    write_silver(df, str(tmp_path), layout)
    assert_rows_equal(read_silver(spark, str(tmp_path)), df)
    assert_rows_equal(
        read_silver_days(spark, str(tmp_path), date(2024, 3, 5), date(2024, 3, 5)), df
    )
    assert sum("=sha256-" not in name for name in list_data_files(tmp_path)) == 3


def test_failed_write_preserves_existing_table(spark, tmp_path):
    df = create_dataframe(spark, "readings", [reading()])
    write_silver(df, str(tmp_path))
    with pytest.raises(Exception, match="made to fail"):
        write_silver(
            df.repartition(2).filter(F.raise_error("made to fail").isNull()),
            str(tmp_path),
        )
    assert_rows_equal(read_silver(spark, str(tmp_path)), df)


def test_write_silver_replaces_table_even_in_dynamic_overwrite_mode(spark, tmp_path):
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        for city in "AB":
            write_silver(
                create_dataframe(spark, "readings", [reading(city)]), str(tmp_path)
            )
    assert_rows_equal(read_silver(spark, str(tmp_path)), [reading("B")])


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    write_silver(
        create_dataframe(spark, "readings", [reading("A"), reading("B")]), str(tmp_path)
    )
    replace_partitions(
        create_dataframe(spark, "readings", [reading("B", temperature=1.0)]),
        str(tmp_path),
    )
    assert_rows_equal(
        read_silver(spark, str(tmp_path)), [reading("A"), reading("B", temperature=1.0)]
    )


def test_range_scan_prunes_partitions_outside_date_range(spark, tmp_path):
    rows = [reading(time=f"2024-03-0{day} 10:00") for day in (4, 5, 6)]
    write_silver(create_dataframe(spark, "readings", rows), str(tmp_path))
    next(tmp_path.glob("*/*2024-03-04/*.parquet")).write_text("not Parquet")
    scanned_df = read_silver_days(
        spark, str(tmp_path), date(2024, 3, 5), date(2024, 3, 6)
    )
    assert_rows_equal(scanned_df, rows[1:])
    assert len(scanned_df.inputFiles()) == 2


@pytest.mark.parametrize("layout", [c.CITY_DAY, [c.DAY]])
@pytest.mark.parametrize(
    ("first", "last"),
    [
        (date(2024, 3, 5), date(2024, 3, 5)),
        (date(2024, 3, 6), date(2024, 3, 5)),
        (date(2025, 1, 1), date(2025, 1, 2)),
        (date(1990, 1, 1), date(2030, 1, 1)),
    ],
)
def test_range_scan_handles_any_date_range_city_and_layout(
    spark, tmp_path, layout, first, last
):
    rows = [
        reading(city, f"2024-03-0{day} 10:00")
        for city in ("007", "{a,b}*", "a:b\\", None)
        for day in (5, 6)
    ]
    write_silver(create_dataframe(spark, "readings", rows), str(tmp_path), layout)
    expected = [row for row in rows if first <= row[c.DAY] <= last]
    assert_rows_equal(read_silver_days(spark, str(tmp_path), first, last), expected)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(0, 80_000, numPartitions=8).select(
        "id", F.sha2(F.hex("id"), 256), F.lit("hot").alias(c.CITY)
    )
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"):
        write_silver(df, str(tmp_path), [c.CITY])
    assert len(list_data_files(tmp_path)) > 3


def test_report_text_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    texts = [
        'a, "b"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "mac\rlines",
        "#first",
        "Ёлка",
        "null",
    ]
    report_df = spark.createDataFrame(
        [(text, 1 / 3) for text in texts], "text string, value double"
    ).coalesce(1)
    write_report(report_df, str(tmp_path))
    assert to_records(
        read_report(spark, str(tmp_path), report_df.schema)
    ) == to_records(report_df)
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [row["text"] for row in csv.DictReader(file)] == texts


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "foreign").mkdir()
    with setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        with setting(spark, "spark.checkpoint.dir", str(tmp_path)), scratch_scope(
            spark
        ):
            assert all(
                str(tmp_path) in file
                for file in materialize(spark.range(3), "numbers").inputFiles()
            )
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]


def test_materialize_with_size_reports_uncompressed_size(spark):
    materialized_df, size_bytes = materialize_with_size(
        spark.range(1000).select(F.lit("x" * 1000).alias("text")), "texts"
    )
    assert materialized_df.count() == 1000
    assert size_bytes > 1000 * 1000


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("512", 512), ("512b", 512), ("2k", 2048), ("3MB", 3 * 2**20)],
)
def test_broadcast_threshold_parses_size_units(spark, text, size):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", text):
        assert broadcast_threshold(spark) == size


COUNTS_SCHEMA = schemas.struct(part=schemas.STRING, total=schemas.LONG)


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("total").alias("total"))


@pytest.fixture
def counters(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["part"])
    table.merge(
        spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], COUNTS_SCHEMA),
        add_up,
        "first",
    )
    return table


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, counters):
    unaffected_files = {
        name for name in list_data_files(counters.path) if name.startswith("part=b")
    }
    for _ in range(2):
        counters.merge(
            spark.createDataFrame([("a", 10), (None, 10)], COUNTS_SCHEMA),
            add_up,
            "second",
        )
    assert_rows_equal(counters.read(), [("a", 11), ("b", 1), (None, 11)])
    assert unaffected_files <= list_data_files(counters.path)
    assert not list(Path(counters.path, "_staged").iterdir())


@pytest.mark.parametrize(
    "stop", ["while staging", "with a partition deleted", "after the overwrite"]
)
def test_interrupted_merge_recovers_without_data_loss_or_duplicates(
    spark, counters, monkeypatch, stop
):
    def failing_store(rows, path):
        rows.limit(1).write.parquet(path)
        raise InterruptedError

    def failing_overwrite(rows, path, partition_by):
        if stop == "with a partition deleted":
            shutil.rmtree(f"{path}/part=a")
        else:
            replace_partitions(rows, path, partition_by)
        raise InterruptedError

    batch_df = spark.createDataFrame([("a", 10), ("b", 10)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", failing_overwrite)
        if stop == "while staging":
            patch.setattr(tables, "store", failing_store)
        counters.merge(batch_df, add_up, "second")
    counters.merge(batch_df, add_up, "second")
    assert_rows_equal(counters.read(), [("a", 11), ("b", 11), (None, 1)])


def test_interrupted_initial_merge_requires_retry_and_is_applied_once(
    spark, tmp_path, monkeypatch
):
    def failing_overwrite(rows, path, partition_by):
        replace_partitions(rows.filter("part = 'a'"), path, partition_by)
        raise InterruptedError

    table = MergeTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["part"])
    batch_df = spark.createDataFrame([("a", 1), ("b", 1)], COUNTS_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", failing_overwrite)
        table.merge(batch_df, add_up, "first")
    with pytest.raises(RuntimeError, match="was cut short"):
        table.merge(batch_df, add_up, "second")
    for change_id in ("first", "second", "first"):
        table.merge(batch_df, add_up, change_id)
    assert_rows_equal(table.read(), [("a", 2), ("b", 2)])


def test_partition_pruning_matches_row_filter(spark, tmp_path):
    days = [
        "0000-01-01",
        "1582-10-10",
        "2024-03-05",
        "+10000-01-01",
        None,
        "2024-03-06",
    ]
    df = spark.createDataFrame(enumerate(days), "id int, day string").withColumn(
        "day", F.col("day").cast("date")
    )
    table = AppendTable(spark, str(tmp_path), df.schema, ["day"])
    table.append(df, "all")
    partitions = Partitions.of(df.filter("id < 5"), "day")
    for filtered_df in (
        table.read(only=partitions),
        table.read().filter(partitions.holds_row()),
    ):
        assert_rows_equal(filtered_df.select("id"), [(row_id,) for row_id in range(5)])
    assert len(table.read(only=partitions).inputFiles()) == 5


def test_append_with_same_load_id_replaces_previous_load(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), COUNTS_SCHEMA, ["part"])
    assert table.read().isEmpty()
    for load_id in ("01", "02", "02"):
        table.append(spark.createDataFrame([("a", 1)], COUNTS_SCHEMA), load_id)
    assert_rows_equal(table.read(), [("a", 1, "01"), ("a", 1, "02")])
    with pytest.raises(ValueError, match="cannot name a folder"):
        table.append(table.read(), "x/../..")
