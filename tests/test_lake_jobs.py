"""Tests for bronze, backfill, retention and the multi-source comparison, using hand-verifiable synthetic rows."""

import csv
import json
import shutil
from datetime import date
from pathlib import Path

import pytest

from meteolake import columns as c
from meteolake import schemas
from meteolake.analytics.wind import wind_potential
from meteolake.plans import backfill, bronze, gold, retention
from meteolake.sources.raw import EmptyInputError
from meteolake.sources.silver import append_silver, read_silver, write_silver
from tests.support import (
    UNSAFE_PARTITION_VALUES,
    assert_rows_equal,
    at,
    current_document,
    list_data_files,
    create_dataframe,
    history_document,
    reading,
)


def create_landed_files_df(spark, contents: dict, landed_at="2024-03-06"):
    rows = [
        {
            "file_id": file_id,
            "landed_at": at(landed_at),
            "content": content if isinstance(content, str) else json.dumps(content),
        }
        for file_id, content in contents.items()
    ]
    return create_dataframe(spark, "current_files", rows)


def test_bronze_ids_are_stable_across_reruns_new_files_and_interruption(
    spark, tmp_path
):
    def load_and_collect(files):
        bronze_df = bronze.load_bronze(
            create_landed_files_df(spark, files), "current", str(tmp_path)
        )
        return sorted(bronze_df.select("doc_id", "file_id", "doc_position").collect())

    files = {
        9: [current_document(), {"error": 1}],
        -5: current_document(),
        3: "{",
        4: " ",
        6: "[]",
    }
    initial_rows = load_and_collect(files)
    assert [row[1:] for row in initial_rows] == [
        (-5, 0),
        (9, 0),
        (9, 1),
    ] and load_and_collect(files) == initial_rows
    updated_rows = load_and_collect(files | {0: current_document()})
    assert updated_rows[:3] == initial_rows and updated_rows[3][1:] == (0, 0)
    (tmp_path / "current_ledger" / "_finished" / "1").unlink()
    assert load_and_collect(files | {0: current_document()}) == updated_rows
    unreadable_df = spark.read.parquet(f"{tmp_path}/current_unreadable")
    assert_rows_equal(unreadable_df.select("file_id", "content"), [(3, "{"), (4, " ")])


def test_bronze_history_accepts_quoted_numbers_only_for_temperature(spark, tmp_path):
    document = history_document(
        "", lat="10", main={"temp": "291.155", "humidity": "50", "pressure": 1013}
    )
    bronze_df = bronze.load_bronze(
        create_landed_files_df(spark, {1: document}), "history", str(tmp_path)
    )
    assert_rows_equal(
        bronze_df.select("city_name", "lat", "main.*"),
        [("", None, 291.155, None, 1013)],
    )


def test_backfill_fills_only_hours_without_valid_current_reading(spark, tmp_path):
    current_docs = [
        current_document(time="2024-03-05 10:15"),
        current_document(time="2024-03-05 11:15", humidity=255),
    ]
    history_docs = [
        history_document("Field", f"2024-03-05T{hour}:00", 283.15, ["fog", "mist"])
        for hour in (10, 11, 12)
    ]
    file_dfs = create_landed_files_df(spark, {1: current_docs}), create_landed_files_df(
        spark, {1: history_docs, 2: history_document("Far", lat=50.0)}
    )
    readings_df = create_dataframe(
        spark, "readings", [reading(temperature=14.0, fuente_dato=c.PREDICTED)]
    )
    lake_dir = f"{tmp_path}/lake"
    gold_dir = f"{tmp_path}/gold"
    for _ in range(2):
        backfilled_df = backfill.backfill_from_history(
            *file_dfs, readings_df, lake_dir, gold_dir
        )
        assert_rows_equal(
            backfill.compute_coverage(backfilled_df),
            [("Alba", "Norland", date(2024, 3, 5), 1, 2, 3, 25 / 3)],
        )
    assert_rows_equal(
        spark.read.parquet(f"{lake_dir}/unmatched_history").select(c.CITY), [("Far",)]
    )

    with pytest.raises(EmptyInputError):
        backfill.backfill_from_history(
            create_landed_files_df(spark, {1: current_docs[1]}),
            create_landed_files_df(spark, {}),
            readings_df,
            f"{lake_dir}-2",
            gold_dir,
        )
    comparison_df = gold.read_reports(spark, gold_dir).select(
        c.OBSERVED_POTENTIAL, c.PREDICTED_POTENTIAL
    )
    assert_rows_equal(comparison_df.dropna(), [(25 / 3, 9.0)])


def test_source_comparison_creates_column_per_source_for_any_name(
    spark, tmp_path, caplog
):
    sources = [
        None,
        "",
        " API",
        "API",
        "Model",
        "a.`b`",
        "api",
        "ciudad",
        "null",
        "two\nlines",
    ]
    rows = [
        reading(temperature=5.0 + i, fuente_dato=source)
        for i, source in enumerate(sources)
    ]
    comparison_df = gold.publish_source_comparison(
        create_dataframe(spark, "readings", rows), str(tmp_path)
    ).drop(*c.PLACE_DAY)
    column_names = [
        "null",
        "",
        " API",
        c.OBSERVED_POTENTIAL,
        c.PREDICTED_POTENTIAL,
        *sources[5:],
    ]
    assert_rows_equal(
        comparison_df,
        [
            *((i + 1, name, float(i)) for i, name in enumerate(column_names)),
            (11, c.DIFFERENCE, -1.0),
        ],
    )
    with next(tmp_path.glob("*/*.csv")).open(newline="", encoding="utf-8") as file:
        assert len({name.lower() for name in next(csv.reader(file))}) == 14

    selected_sources_df = gold.publish_source_comparison(
        create_dataframe(spark, "readings", rows[:4]), str(tmp_path), ["Other", "API"]
    )
    assert_rows_equal(
        selected_sources_df.drop(*c.PLACE_DAY), [(1, "Other", None), (2, "API", 3.0)]
    )
    assert caplog.text.count("No reading has the source") == 1


READINGS = [
    reading(city, f"2024-03-0{day} 1{hour}:00", float(day * hour), fuente_dato=source)
    for city in ("Alba", UNSAFE_PARTITION_VALUES[0])
    for day in (1, 2, 3)
    for hour, source in enumerate([c.OBSERVED, c.OBSERVED, c.PREDICTED, None])
] + [reading(humidity=None, time="2024-03-01 09:00"), reading(fecha_analisis=None)]


def test_reports_match_full_run_after_expiry_late_rows_and_reruns(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    archive_dir = f"{tmp_path}/archive"
    for batch_id, rows, cutoff_day in [
        ("a", READINGS[::2], 2),
        ("b", READINGS[1::2], 3),
        ("a", READINGS[::2], 3),
    ]:
        retention.load_readings(
            create_dataframe(spark, "readings", rows), batch_id, table_dir, archive_dir
        )
        retention.expire_readings(
            spark, table_dir, archive_dir, date(2024, 3, cutoff_day)
        )
    assert_rows_equal(
        read_silver(spark, table_dir),
        [row for row in READINGS if row[c.DAY] in (None, date(2024, 3, 3))],
    )
    retention.publish_retained(spark, table_dir, archive_dir, f"{tmp_path}/retained")
    gold.publish_reports(
        create_dataframe(spark, "readings", READINGS), f"{tmp_path}/whole"
    )
    assert_rows_equal(
        gold.read_reports(spark, f"{tmp_path}/retained"),
        gold.read_reports(spark, f"{tmp_path}/whole"),
    )


def test_interrupted_load_completes_on_retry_without_rewriting_existing_files(
    spark, tmp_path, monkeypatch
):
    def interrupted_append(df, path, layout):
        append_silver(df.filter("ciudad = 'Alba'"), path, layout)
        raise InterruptedError

    table_dir = f"{tmp_path}/table"
    archive_dir = f"{tmp_path}/archive"
    readings_df = create_dataframe(spark, "readings", READINGS)
    retention.load_readings(readings_df, "first", table_dir, archive_dir)
    files_before = list_data_files(table_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "append_silver", interrupted_append)
        retention.load_readings(readings_df, "second", table_dir, archive_dir)
    retention.load_readings(readings_df, "second", table_dir, archive_dir)
    assert_rows_equal(read_silver(spark, table_dir), READINGS * 2)
    assert files_before <= list_data_files(table_dir)


def test_interrupted_expiry_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch
):
    def interrupted_overwrite(df, path, *_, **__):
        shutil.rmtree(path)
        raise InterruptedError

    table_dir = f"{tmp_path}/table"
    archive_dir = f"{tmp_path}/archive"
    write_silver(
        create_dataframe(spark, "readings", READINGS).selectExpr("7L AS doc_id", "*"),
        table_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(retention, "write_silver", interrupted_overwrite)
        retention.expire_readings(spark, table_dir, archive_dir, date(2024, 3, 3))
    retention.expire_readings(spark, table_dir, archive_dir, date(2024, 3, 3))
    tiers_df = retention.read_tiers(spark, table_dir, archive_dir)
    assert_rows_equal(
        tiers_df.groupBy("tier").sum("row_count"), [("archive", 17), ("silver", 9)]
    )
    assert_rows_equal(
        read_silver(spark, table_dir, schemas.TRACED_SILVER)
        .select("doc_id")
        .distinct(),
        [(7,)],
    )
    assert Path(table_dir, "ciudad=Alba", "fecha_analisis=2024-03-03").is_dir()


def test_wind_potential_uses_latest_document_per_timestamp(spark):
    def make_wind_doc(hour, speed_kph, direction_deg, city="Alba"):
        document = current_document(city, f"2024-03-05 {hour}:00")
        return document | {
            "current": document["current"]
            | {"wind_kph": speed_kph, "wind_degree": direction_deg}
        }

    initial_docs = [
        make_wind_doc(1, 99, 0),
        make_wind_doc(1, 36, 360),
        make_wind_doc(2, 0, 22.4),
        make_wind_doc(3, 72, 22.5),
        make_wind_doc(4, 10, 10),
    ]
    files_df = create_landed_files_df(
        spark,
        {
            1: initial_docs,
            2: [make_wind_doc(4, "10", 10), make_wind_doc(1, 0, 180, "Calm")],
        },
    )
    assert_rows_equal(
        wind_potential(files_df).drop(c.COUNTRY),
        [
            ("Alba", 0, 2, 18.0, 306.25, 1 / 9),
            ("Alba", 1, 1, 72.0, 4900.0, 8 / 9),
            ("Calm", 4, 1, 0.0, 0.0, None),
        ],
    )
