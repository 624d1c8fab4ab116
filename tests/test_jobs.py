"""Tests for batch job outputs, including after failures and reruns. Corrupt inputs are synthetic."""

import json
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from meteolake import columns as c
from meteolake import schemas
from meteolake.operators.normalize import normalize_current
from meteolake.operators.reports import best_worst_days
from meteolake.operators.responses import parse_responses
from meteolake.plans import compaction, gold, landing, merges, queries, silver
from meteolake.sources import tables
from meteolake.sources.gold import read_report
from meteolake.sources.raw import EmptyInputError, read_files, read_json
from meteolake.sources.silver import append_silver, read_silver
from tests.support import (
    UNSAFE_PARTITION_VALUES,
    assert_rows_equal,
    at,
    current_document,
    list_data_files,
    delivered,
    create_dataframe,
    history_document,
    reading,
    to_records,
    response,
    run_sql,
    write_files,
)


@pytest.fixture
def table(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def aside(tmp_path):
    return str(tmp_path / "aside")


def test_load_current_writes_typed_silver_rows(spark, tmp_path, table):
    raw_dir = write_files(
        tmp_path / "raw",
        a=current_document(time="2024-03-05 9:05", temperature=21.456),
        cut="{",
    )
    assert [silver.load_current(spark, raw_dir, table) for _ in range(2)] == [2, 2]

    null_row, row = to_records(read_silver(spark, table).orderBy(c.CITY))
    load_metadata = {c.LOADED_AT: row[c.LOADED_AT], c.SOURCE: c.CURRENT_FEED}
    assert row == reading(time="2024-03-05 09:05", temperature=21.46) | load_metadata
    assert null_row == dict.fromkeys(row) | load_metadata
    assert any(
        name.startswith("ciudad=Alba/fecha_analisis=2024-03-05/")
        for name in list_data_files(table)
    )


def test_load_by_day_writes_one_file_per_day_sorted_by_city(spark, tmp_path, table):
    raw_dir = write_files(
        tmp_path / "raw",
        **{city: current_document(city) for city in ("Cora", "007", "Brea", "Alba")},
    )
    silver.load_current(spark, raw_dir, table, by_day=True)
    (file,) = list_data_files(table)
    assert file.startswith("fecha_analisis=2024-03-05/part-")
    assert [row[c.CITY] for row in to_records(read_silver(spark, table))] == [
        "007",
        "Alba",
        "Brea",
        "Cora",
    ]


def test_empty_or_missing_input_leaves_silver_unchanged(spark, tmp_path, table):
    silver.load_current(
        spark, write_files(tmp_path / "raw", a=current_document()), table
    )
    files_before = list_data_files(table)
    with pytest.raises(EmptyInputError):
        silver.load_current(
            spark, write_files(tmp_path / "empty", blank="", none="[]"), table
        )
    for load in (silver.load_current, silver.load_history):
        with pytest.raises(AnalysisException):
            load(spark, str(tmp_path / "missing"), table)
    assert list_data_files(table) == files_before


@pytest.mark.parametrize("infer", [True, False])
def test_load_history_writes_one_row_per_condition(
    spark, odd_lake, tmp_path, table, infer
):
    files = {
        str(row["file_id"]): row["content"]
        for row in to_records(run_sql(odd_lake, "FROM history_files"))
    }
    silver.load_history(spark, write_files(tmp_path / "raw", **files), table, infer)
    expected_sql = "SELECT * EXCLUDE (origin, id, landed_at, condition_position) FROM history_rows WHERE origin = 'file'"
    stored_df = read_silver(spark, table, schemas.HISTORY_SILVER)
    assert_rows_equal(
        stored_df.drop(c.LOADED_AT),
        run_sql(odd_lake, expected_sql, uses="history_rows"),
    )
    assert stored_df.select(c.LOADED_AT).distinct().count() == 1


@pytest.mark.parametrize(
    ("content", "rows"), [({"error": 1}, 0), ("", 0), ({"weather": [None]}, 1)]
)
def test_history_fields_missing_from_all_files_are_null(
    spark, tmp_path, table, content, rows
):
    silver.load_history(spark, write_files(tmp_path / "raw", only=content), table)
    assert_rows_equal(
        read_silver(spark, table, schemas.HISTORY_SILVER).drop(c.LOADED_AT),
        [(None,) * 10] * rows,
    )


@pytest.mark.parametrize("infer", [True, False])
def test_load_history_ignores_extra_keys_differing_only_in_case(
    spark, tmp_path, table, infer
):
    document = history_document(Lat=1.0, MAIN="x", main={"temp": 20.0, "Temp": 99.0})
    silver.load_history(
        spark, write_files(tmp_path / "raw", odd=document), table, infer
    )
    assert_rows_equal(
        read_silver(spark, table, schemas.HISTORY_SILVER).select(
            c.LATITUDE, c.TEMPERATURE
        ),
        [(10.0, 20.0)],
    )


@pytest.mark.parametrize(
    ("fmt", "hour"), [(None, None), ("iso", "09"), ("yyyy-MM-dd'T'HH:mmXXX", "09")]
)
def test_load_history_supports_custom_timestamp_formats(
    spark, tmp_path, table, fmt, hour
):
    raw_dir = write_files(
        tmp_path / "raw", file=history_document(time="2024-03-05T10:00+01:00")
    )
    silver.load_history(spark, raw_dir, table, fmt=fmt)
    stored_df = read_silver(spark, table, schemas.HISTORY_SILVER)
    assert_rows_equal(
        stored_df.select(c.HISTORY_TIME), [(hour and at(f"2024-03-05 {hour}:00"),)]
    )


@pytest.mark.parametrize("load", [silver.load_current, silver.load_history])
def test_load_logs_well_formed_files_exceeding_parser_limits(
    spark, tmp_path, table, caplog, load
):
    load(
        spark,
        write_files(
            tmp_path / "raw",
            cut="{",
            deep='{"a":' * 1100 + "1" + "}" * 1100,
            plain={"lat": 1},
        ),
        table,
    )
    assert "1 files, such as deep.json, are beyond the limits" in caplog.text


RESPONSES = [
    response(
        1,
        200,
        json.dumps(current_document(temperature=1.0) | {"unknown": None}, indent=2),
        "2024-03-05 10:00",
    ),
    response(
        2,
        203,
        current_document(time="2024-03-01 00:00", temperature=2.0),
        "2024-03-05 11:00",
    ),
    response(3, 503, current_document(temperature=3.0), "2024-03-05 12:00"),
    response(4, None),
    response(5, 200, " "),
    response(6, 200, "[{}]"),
]
EXPECTED_REJECTION_REASONS = [
    (3, "http_error"),
    (4, "no_response"),
    (5, "empty_body"),
    (6, "bad_json"),
]


def test_responses_split_into_accepted_and_rejected(spark, table):
    responses_df = create_dataframe(spark, "api_responses", RESPONSES)
    accepted_df, rejected_df = parse_responses(responses_df)
    assert_rows_equal(
        accepted_df.select("response_id", "current.temp_c"), [(1, 1.0), (2, 2.0)]
    )
    assert_rows_equal(
        rejected_df.select("response_id", "outcome"), EXPECTED_REJECTION_REASONS
    )
    stored_df = landing.write_responses_by_outcome(responses_df, table)
    assert_rows_equal(
        stored_df.filter("outcome != 'accepted'").select(*rejected_df.columns),
        rejected_df,
    )


def test_ingest_lands_only_accepted_documents_without_transforming_them(
    spark, table, aside
):
    for _ in range(2):
        assert (
            landing.ingest_responses(
                create_dataframe(spark, "api_responses", RESPONSES), aside, table
            )
            == 2
        )
    landed_documents = [
        json.loads(row.value) for row in spark.read.text(aside).collect()
    ]
    assert sorted(landed_documents, key=len) == [
        json.loads(row["body"]) for row in (RESPONSES[1], RESPONSES[0])
    ]


def test_snapshot_uses_last_successful_response_not_latest_reading(spark, table, aside):
    landing.take_snapshot(
        create_dataframe(spark, "api_responses", RESPONSES), aside, table
    )
    with pytest.raises(EmptyInputError):
        landing.take_snapshot(
            create_dataframe(spark, "api_responses", RESPONSES[2:]), aside, table
        )
    stored_df = read_silver(spark, table, landing.SNAPSHOT_SCHEMA)
    assert_rows_equal(
        stored_df.select("place_query", c.TEMPERATURE), [("Alba, Norland", 2.0)]
    )


def test_reloading_one_feed_preserves_the_other(spark, table):
    silver.write_unified_history(
        create_dataframe(
            spark, "history_docs", [delivered(1, "2024-03-06", history_document())]
        ),
        table,
    )
    for doc_id, time in [(2, "2024-03-04 10:00"), (3, "2024-03-05 10:00")]:
        documents = [delivered(doc_id, "2024-03-06", current_document(time=time))]
        silver.write_unified_current(
            create_dataframe(spark, "current_docs", documents), table
        )
    assert_rows_equal(
        silver.read_unified(spark, table).select("feed", "doc_id"),
        [("history", 1), ("current", 3)],
    )


def test_reload_rewrites_only_partitions_with_new_documents(spark, table):
    old_docs = [
        delivered(i, "2024-03-05", current_document(city))
        for i, city in enumerate(["Kept", "Alba", ""])
    ]
    new_docs = [
        delivered(i, "2024-03-09", current_document(city))
        for i, city in enumerate(["Alba", None], 3)
    ]
    load_ts = at("2024-03-06")
    reload_ts = at("2024-03-10")
    silver.store_current(
        create_dataframe(spark, "current_docs", old_docs),
        table,
        at=load_ts,
        keep=["doc_id"],
    )
    unaffected_files = {name for name in list_data_files(table) if "Kept" in name}
    for _ in range(2):
        merges.reload_affected_partitions(
            create_dataframe(spark, "current_docs", old_docs + new_docs),
            load_ts,
            table,
            at=reload_ts,
        )
        stored_df = read_silver(spark, table, schemas.TRACED_SILVER).select(
            "doc_id", c.LOADED_AT
        )
        assert_rows_equal(
            stored_df,
            [
                (0, load_ts),
                (1, reload_ts),
                (2, reload_ts),
                (3, reload_ts),
                (4, reload_ts),
            ],
        )
    assert unaffected_files <= list_data_files(table)


@pytest.mark.parametrize("order", ["aba", "bab"])
def test_upsert_is_independent_of_batch_order_and_timestamp_format(
    spark, table, aside, order
):
    batches = {
        "a": [
            delivered(1, "2024-03-06", current_document(time="2024-03-05 02:00")),
            delivered(2, "2024-03-06", current_document(time="2024-03-05 03:00")),
            delivered(3, "2024-03-06", current_document(city="")),
        ],
        "b": [
            delivered(
                0,
                "2024-03-07",
                current_document(time="2024-03-04T21:00:00-05:00", temperature=None),
            )
        ],
    }
    for batch_id in order:
        merged_df = merges.upsert_current(
            create_dataframe(spark, "current_docs", batches[batch_id]),
            batch_id,
            table,
            aside,
        )
    expected = [(0, date(2024, 3, 4), None), (2, date(2024, 3, 5), 20.0)]
    assert_rows_equal(merged_df.select("doc_id", c.DAY, c.TEMPERATURE), expected)
    assert_rows_equal(spark.read.parquet(aside).select("doc_id"), [(3,)])


def test_single_row_upsert_rewrites_one_bucket_of_one_day(spark, table, aside):
    initial_docs = [
        delivered(
            0, "2024-03-07", current_document(f"City {i}", f"2024-03-0{day} 10:00")
        )
        for i in range(30)
        for day in (5, 6)
    ]
    merges.upsert_current(
        create_dataframe(spark, "current_docs", initial_docs),
        "first",
        table,
        aside,
        buckets=4,
    )
    files_before = list_data_files(table)
    late_df = create_dataframe(
        spark,
        "current_docs",
        [delivered(1, "2024-03-08", current_document("City 7", temperature=1.0))],
    )
    merged_df = merges.upsert_current(late_df, "late", table, aside)
    assert (
        len(files_before),
        len(files_before - list_data_files(table)),
        len(list_data_files(table)),
    ) == (8, 1, 8)
    assert_rows_equal(merged_df.groupBy(c.TEMPERATURE).count(), [(20.0, 59), (1.0, 1)])


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_reexport_replaces_all_conditions_even_with_empty_list(
    spark, table, aside, order
):
    batches = {
        "a": [
            delivered(
                1,
                "2024-03-06",
                history_document("Alba", conditions=["rain", "mist", "fog"]),
            ),
            delivered(2, "2024-03-06", history_document("", conditions=["rain"])),
            delivered(3, "2024-03-06", history_document(time="pending")),
        ],
        "b": [
            delivered(
                4,
                "2024-03-07",
                history_document(
                    "Alba", "2024-03-05 10:00:00 +0000 UTC", conditions=["sun"]
                ),
            ),
            delivered(5, "2024-03-07", history_document(None, conditions=[])),
        ],
    }
    for batch_id in order:
        merged_df = merges.merge_exports(
            create_dataframe(spark, "history_docs", batches[batch_id]),
            batch_id,
            table,
            aside,
        )
    assert_rows_equal(
        merged_df.select("doc_id", "condition_position", c.CONDITION), [(4, 0, "sun")]
    )
    assert_rows_equal(spark.read.parquet(aside).select("doc_id"), [(3,)])


def test_compacted_raw_files_decode_to_the_same_documents(spark, lake, table, aside):
    files_df = spark.read.parquet(f"{lake}/current_files.parquet")
    expected, unreadable_files = {}, []
    for file in to_records(files_df):
        try:
            parsed = json.loads(file["content"])
        except ValueError:
            parsed = None
        documents = parsed if isinstance(parsed, list) else [parsed]
        if all(isinstance(document, dict) for document in documents):
            expected |= {
                (file["file_id"], i, file["landed_at"].date()): item
                for i, item in enumerate(documents)
            }
        else:
            unreadable_files.append(file)

    for _ in range(2):
        compacted_rows = compaction.compact_raw(files_df, table, aside).collect()
    assert len(compacted_rows) == len(expected) == spark.read.text(table).count()
    assert {
        tuple(row[:3]): json.loads(row.document) for row in compacted_rows
    } == expected
    assert_rows_equal(spark.read.parquet(aside), unreadable_files)


def test_compaction_preserves_numeric_literals(spark, tmp_path, table, aside):
    document = (
        r'{"a":[1e999,-0.0,0.12345678901234567890123,1E-999],"b\"1":"2 \\","c":{"d":3}}'
    )
    files_df = read_files(
        spark, write_files(tmp_path / "raw", file=f"[{document},\n {document}]")
    )
    assert_rows_equal(
        compaction.compact_raw(files_df, table, aside).select("document"),
        [(document,)] * 2,
    )


def test_compaction_quarantines_entire_file_exceeding_parser_limits(
    spark, tmp_path, table, aside
):
    raw_dir = write_files(
        tmp_path / "raw",
        usual=current_document(),
        huge=[{}, {"text": "x" * 21_000_000}, {}],
    )
    assert compaction.compact_raw(read_files(spark, raw_dir), table, aside).count() == 1
    assert_rows_equal(spark.read.parquet(aside).select("file_name"), [("huge.json",)])


def test_read_compacted_matches_reading_raw_directory(spark, tmp_path, table, aside):
    raw_dir = write_files(
        tmp_path / "raw",
        a=current_document(humidity=61.5),
        b=[current_document("Brea")] * 2,
    )
    write_files(
        tmp_path / "raw" / "later", a=current_document("007", temperature="n/a")
    )
    assert (
        compaction.compact_raw(read_files(spark, raw_dir), table, aside)
        .select("file_id")
        .distinct()
        .count()
        == 3
    )
    schema = schemas.CURRENT_DOCUMENT
    assert_rows_equal(
        compaction.read_compacted(spark, table, schema),
        read_json(spark, raw_dir, schema),
    )


def test_compaction_summary_counts_all_rows_and_files(spark, lake):
    expected_sql = """
        SELECT
            ciudad, fecha_analisis, count(*), min(fecha_hora_medicion), max(fecha_hora_medicion),
            count(DISTINCT (landed_at < '2024-03-27 12:00:00Z', landed_at < '2024-03-30 12:00:00Z')), 1
        FROM delivered_current GROUP BY ciudad, fecha_analisis
    """
    assert_rows_equal(
        queries.compact_silver(spark, lake),
        run_sql(lake, expected_sql, uses="delivered_current"),
    )


@pytest.fixture
def fragmented(spark, table):
    """Append six batches to one city-day partition and one to another, with an extra doc_id column. Return the rows."""
    for doc_id, city in enumerate(["007"] * 6 + ["008"]):
        documents_df = create_dataframe(
            spark,
            "current_docs",
            [delivered(doc_id, "2024-03-06", current_document(city))] * 20,
        )
        append_silver(normalize_current(documents_df, keep=["doc_id"]), table)
    return to_records(read_silver(spark, table, schemas.TRACED_SILVER))


def test_compaction_splits_large_partitions_and_skips_compact_ones(
    spark, table, fragmented
):
    unaffected_files = {name for name in list_data_files(table) if "=008" in name}
    file_size = spark.read.parquet(table).select("_metadata.file_size").first()[0]
    summary_df = compaction.compact_partitions(spark, table, file_bytes=4 * file_size)
    assert_rows_equal(
        summary_df.select(c.CITY, "files_before", "files_after"),
        [("007", 6, 2), ("008", 1, 1)],
    )
    assert unaffected_files <= list_data_files(table)
    assert_rows_equal(read_silver(spark, table, schemas.TRACED_SILVER), fragmented)


def test_compaction_preserves_unsafe_partition_values(spark, table):
    rows = [reading(city) for city in UNSAFE_PARTITION_VALUES]
    for _ in range(2):
        append_silver(create_dataframe(spark, "readings", rows), table)
    summary_df = compaction.compact_partitions(spark, table).select(
        c.CITY, "files_before", "files_after"
    )
    assert_rows_equal(summary_df, [(city, 2, 1) for city in UNSAFE_PARTITION_VALUES])
    assert_rows_equal(read_silver(spark, table), rows * 2)


@pytest.mark.parametrize(
    "layout",
    [[], [c.DAY], [c.DAY, c.CITY], [c.SOURCE, *c.CITY_DAY], [*c.CITY_DAY, c.SOURCE]],
)
def test_compaction_and_reload_reject_mismatched_partition_layout(spark, table, layout):
    for _ in range(2):
        append_silver(create_dataframe(spark, "readings", [reading()]), table, layout)
    with pytest.raises(ValueError, match="is not partitioned by"):
        compaction.compact_partitions(spark, table)
    documents_df = create_dataframe(
        spark, "current_docs", [delivered(1, "2024-03-06", current_document())]
    )
    with pytest.raises(ValueError, match="is not partitioned by"):
        merges.reload_affected_partitions(documents_df, at("2024-03-06"), table)
    assert_rows_equal(read_silver(spark, table), [reading()] * 2)


def test_compaction_rejects_streaming_sink_table(spark, table):
    Path(table, "_spark_metadata").mkdir(parents=True)
    with pytest.raises(ValueError, match="written by a stream"):
        compaction.compact_partitions(spark, table)


def test_upsert_rejects_mismatched_partition_layout_without_modifying_table(
    spark, table, aside
):
    documents_df = create_dataframe(
        spark, "current_docs", [delivered(1, "2024-03-06", current_document())]
    )
    silver.store_current(documents_df, table)
    paths_before = set(Path(table).rglob("*"))
    with pytest.raises(ValueError, match=f"is not partitioned by {c.UTC_DAY}"):
        merges.upsert_current(documents_df, "batch", table, aside)
    assert set(Path(table).rglob("*")) == paths_before


def test_interrupted_compaction_preserves_existing_and_later_appended_rows(
    spark, table, fragmented, monkeypatch
):
    def interrupted_overwrite(rows, path, partition_by):
        shutil.rmtree(f"{path}/ciudad=007")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", interrupted_overwrite)
        compaction.compact_partitions(spark, table)
    merges.append_current(
        create_dataframe(
            spark, "current_docs", [delivered(9, "2024-03-07", current_document("007"))]
        ),
        table,
    )
    compaction.compact_partitions(spark, table)

    stored_df = read_silver(spark, table, schemas.TRACED_SILVER)
    assert_rows_equal(stored_df.filter("doc_id IS NOT NULL"), fragmented)
    assert (stored_df.count(), len(list_data_files(table))) == (len(fragmented) + 1, 2)


def test_publish_overwrites_all_three_reports(spark, table, caplog):
    gold.publish_reports(
        create_dataframe(
            spark, "readings", [reading("Old"), reading("Old", fuente_dato="Model")]
        ),
        table,
    )
    assert "No reading has the source" not in caplog.text
    paths = gold.publish_reports(
        create_dataframe(spark, "readings", [reading(" New ")]), table
    )
    assert "No reading has the source 'Model'" in caplog.text

    assert list(paths) == [
        gold.BEST_WORST_REPORT,
        gold.CLIMATE_REPORT,
        gold.COMPARISON_REPORT,
    ]
    assert_rows_equal(
        gold.read_reports(spark, table).select("report", c.CITY),
        zip(paths, ["New", None, "New"]),
    )


def test_comparison_warns_on_missing_source_but_not_on_null_scores(
    spark, table, caplog
):
    report_df = gold.publish_comparison(
        create_dataframe(
            spark, "readings", [reading(humidity=None, fuente_dato="Model")]
        ),
        table,
    )
    assert_rows_equal(report_df.drop(*c.PLACE_DAY), [(None, None, None)])
    assert "source 'API'" in caplog.text
    assert "source 'Model'" not in caplog.text


def test_run_lake_accepts_custom_source_labels(spark, table, aside):
    documents_df = create_dataframe(
        spark, "current_docs", [delivered(1, "2024-03-06", current_document())]
    )
    readings_df = create_dataframe(
        spark,
        "readings",
        [reading(temperature=18.0, fuente_dato=label) for label in ("Guess", "Seen")],
    )
    reports = gold.run_lake(
        documents_df, readings_df, table, aside, observed="Seen", predicted="Guess"
    )
    assert_rows_equal(
        reports[gold.COMPARISON_REPORT].drop(*c.PLACE_DAY), [(15.0, 13.0, 2.0)]
    )


def test_incremental_refresh_matches_full_run_and_is_idempotent(spark, table, aside):
    initial_rows = [
        reading("Alba", f"2024-03-0{day} 10:00", 10.0 * day) for day in (1, 2, 3)
    ]
    late_rows = [reading("Alba", "2024-03-03 11:00", 0.0), reading("Brea")]
    gold.refresh_best_worst_days(
        create_dataframe(spark, "readings", initial_rows), "first", aside, table
    )
    expected = [
        ("Alba", c.BEST_DAY, 25.0, "moved"),
        ("Alba", c.WORST_DAY, 5.0, "kept"),
        ("Brea", c.BEST_DAY, None, "new"),
    ]
    for _ in range(2):
        changes_df = gold.refresh_best_worst_days(
            create_dataframe(spark, "readings", late_rows), "late", aside, table
        )
        assert_rows_equal(
            changes_df.select(c.CITY, c.DAY_TYPE, "previous_potential", "change"),
            expected,
        )
        published_df = read_report(
            spark, f"{table}/{gold.BEST_WORST_REPORT}", schemas.BEST_WORST_DAYS
        )
        assert_rows_equal(
            published_df,
            best_worst_days(
                create_dataframe(spark, "readings", initial_rows + late_rows)
            ),
        )


def test_incremental_refresh_reads_totals_only_for_months_in_batch(spark, table, aside):
    initial_rows = [
        reading("Alba", "2024-01-10 10:00", 30.0),
        reading("Alba", "2024-02-10 10:00", 40.0),
    ]
    gold.refresh_best_worst_days(
        create_dataframe(spark, "readings", initial_rows), "first", aside, table
    )
    (january_file,) = Path(aside).glob("totals/month=2024-01-01/*/*.parquet")
    january_file.write_text("not Parquet")

    late_df = create_dataframe(
        spark, "readings", [reading("Alba", "2024-02-10 11:00", 0.0)]
    )
    changes_df = gold.refresh_best_worst_days(late_df, "late", aside, table)
    expected = [(c.BEST_DAY, 25.0, 35.0, "moved"), (c.WORST_DAY, 15.0, 25.0, "moved")]
    assert_rows_equal(
        changes_df.select(c.DAY_TYPE, c.DAILY_MEAN, "previous_potential", "change"),
        expected,
    )
