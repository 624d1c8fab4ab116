"""Tests for validation, audits and approximations with no exact SQL equivalent. The edge-case JSON is synthetic."""

import json
import math
from datetime import date

import pytest

from meteolake import columns as c
from meteolake.analytics.queries import approx_potential_quantiles
from meteolake.quality import (
    deliveries,
    profiles,
    queries,
    raw_files,
    reconciliation,
    sensors,
    validation,
)
from meteolake.sources.lake import read_table
from tests.support import (
    assert_rows_equal,
    at,
    current_document,
    delivered,
    create_dataframe,
    history_document,
    reading,
    to_records,
    run_sql,
)


def test_every_reading_is_either_valid_or_quarantined(spark, odd_lake, tmp_path):
    readings_df = read_table(spark, odd_lake, "readings")
    valid_df, quarantine_df = validation.validate(readings_df, str(tmp_path))
    assert_rows_equal(valid_df.unionByName(quarantine_df.drop("reasons")), readings_df)
    assert validation.with_failure_reasons(valid_df).filter("reasons != ''").isEmpty()


def test_failure_reasons_list_all_violated_rules_in_order(spark):
    rows = [
        reading(temperature=60.0, humidity=0, presion_milibares=None),
        reading(
            " ",
            temperature=float("nan"),
            fecha_procesamiento_pipeline=at("2024-03-05 09:59"),
        ),
        dict.fromkeys(reading()) | {c.PRESSURE: 0.0},
    ]
    assert [
        row.reasons
        for row in validation.with_failure_reasons(
            create_dataframe(spark, "readings", rows)
        ).collect()
    ] == [
        "",
        "no_place,bad_temperature,future",
        "no_place,no_time,bad_position,bad_temperature,bad_humidity,bad_pressure,no_source",
    ]


def test_silver_audit_detects_missing_orphaned_and_mismatched_rows(spark):
    documents = [
        current_document(city) for city in ("", "Lost", "Doubled", "Edited", "Edited")
    ]
    documents.append(current_document("Shifted", region=None))
    silver = [reading(city) for city in (None, "Stray", "Doubled", "Doubled")]
    silver += [reading("Edited", temperature=20.01)] * 2 + [
        reading("Shifted", region="Norland", pais=None)
    ]
    documents = create_dataframe(spark, "current_docs", documents)
    silver = create_dataframe(spark, "readings", silver)

    expected = [(None, "matches"), ("Lost", "missing"), ("Stray", "orphaned")]
    expected += [(city, "differs") for city in ("Doubled", "Edited", "Shifted")]
    assert_rows_equal(
        reconciliation.audit_silver(documents, silver).select(c.CITY, "status"),
        expected,
    )
    with pytest.raises(
        reconciliation.StaleSilverError, match="3 differs, 1 missing, 1 orphaned"
    ):
        reconciliation.require_silver_matches(documents, silver)


def test_schema_drift_is_detected_for_any_depth_and_field_name(spark):
    nested_json = '{"a":' * 40 + "1" + "}" * 40
    contents = [nested_json, '[7, {"x.y": [[null], "1"], "": {}}]', '{"never": NaN}']
    rows = [
        {"file_id": n, "landed_at": at("2024-03-05"), "content": text}
        for n, text in enumerate(contents)
    ]
    expected = [
        (".".join("a" * depth), "number" if depth == 40 else "object")
        for depth in range(1, 41)
    ]
    expected += [
        ("x.y", "array"),
        ("x.y[]", "array"),
        ("x.y[]", "string"),
        ("x.y[][]", "null"),
        ("", "object"),
    ]
    assert_rows_equal(
        raw_files.detect_schema_drift(
            create_dataframe(spark, "history_files", rows)
        ).select("path", "kind"),
        expected,
    )


def create_archived_files_df(spark, *contents):
    rows = [
        {
            "file_id": file_id,
            "file_name": f"{file_id}.json",
            "landed_at": at("2024-03-05"),
            "content": text,
        }
        for file_id, text in enumerate(contents)
    ]
    return create_dataframe(spark, "current_files", rows)


def test_schema_drift_accepts_duplicate_keys_and_huge_numbers_but_not_trailing_text(
    spark,
):
    files_df = create_archived_files_df(
        spark, '{"a": 1, "a": true, "b": 1e999}', '{"c": 1} x', '{"b": 2}', "", "7"
    )
    drift_df = raw_files.detect_schema_drift(files_df)
    assert_rows_equal(
        drift_df.select("path", "kind", "files"),
        [("a", "boolean", 1), ("b", "number", 2)],
    )


def test_file_audit_distinguishes_exceeded_parser_limits_from_malformed_json(spark):
    nested_json = '{"a":' * 1100 + "1" + "}" * 1100
    files_df = create_archived_files_df(
        spark,
        nested_json,
        '{"a":' + "1" * 1100 + "}",
        '{"' + "a" * 60_000 + '":1}',
        nested_json[:-1],
        "{]",
    )
    verdicts = [
        row.verdict
        for row in raw_files.audit_files(files_df).orderBy("file_id").collect()
    ]
    assert verdicts == ["too_complex"] * 3 + ["malformed"] * 2
    with pytest.raises(Exception, match="0.json is beyond the limits"):
        raw_files.detect_schema_drift(create_archived_files_df(spark, nested_json))


def test_values_lost_in_silver_are_reported_with_count_and_example(spark):
    documents = [
        current_document(humidity=value) for value in (61.5, 61.5, None, 50)
    ] + [current_document(time="soon")]
    lost_df = (
        raw_files.find_lost_values(
            create_archived_files_df(spark, json.dumps(documents))
        )
        .filter("lost > 0")
        .drop("landed_date")
    )
    assert_rows_equal(
        lost_df,
        [
            (c.HUMIDITY, 5, 4, 2, "61.5"),
            (c.MEASURED_AT, 5, 5, 1, "soon"),
            (c.DAY, 5, 5, 1, "soon"),
        ],
    )


def test_history_gaps_exclude_invalid_sites_and_extend_to_latest_hour(spark):
    hours_by_site = {
        ("Alba", 10.0): (10, 13, 15),
        ("Brea", 10.0): (11, 12),
        (None, 10.0): (10, 20),
        ("Alba", 999.0): (10, 14),
    }
    documents = [
        delivered(
            0, "2024-03-06", history_document(city, f"2024-03-05 {hour}:00:00", lat=lat)
        )
        for city, lat in hours_by_site
        for hour in hours_by_site[city, lat]
    ]
    gaps = [
        ("Alba", 11, 12, 2, False),
        ("Alba", 14, 14, 1, False),
        ("Brea", 13, 15, 3, True),
    ]
    assert_rows_equal(
        deliveries.history_gaps(
            create_dataframe(spark, "history_docs", documents)
        ).drop(*c.POSITION),
        [
            (city, at(f"2024-03-05 {start}:00"), at(f"2024-03-05 {end}:00"), *rest)
            for city, start, end, *rest in gaps
        ],
    )


def test_temperature_jumps_flag_large_changes_over_short_intervals(spark):
    temperatures = {
        "10:00": 5.0,
        "10:30": 7.0,
        "11:00": 16.0,
        "13:00": 27.0,
        "17:00": 0.0,
        "18:00": -12.0,
    }
    rows = [
        reading(time=f"2024-03-05 {time}", temperature=value)
        for time, value in temperatures.items()
    ]
    jumps_df = sensors.temperature_jumps(
        create_dataframe(spark, "readings", rows)
    ).select("hour_start", "hours_since_last", "jump")
    assert_rows_equal(
        jumps_df,
        [(at("2024-03-05 13:00"), 2, 11.0), (at("2024-03-05 18:00"), 1, -12.0)],
    )


def test_station_offsets_compare_stations_over_overlapping_hours(spark):
    measurements = [
        (10, 1.0, 10.0),
        (10, 2.0, 12.0),
        (10, 3.0, 17.0),
        (11, 1.0, 15.0),
        (11, 2.0, 14.0),
        (12, 3.0, 30.0),
    ]
    rows = [
        reading(time=f"2024-03-05 {hour}:00", temperature=value, latitud=lat)
        for hour, lat, value in measurements
    ]
    offsets_df = sensors.station_offsets(
        create_dataframe(spark, "readings", rows)
    ).drop(*c.PLACE, c.LONGITUDE)
    assert_rows_equal(
        offsets_df, [(1.0, 2, -1.75, 2.75), (2.0, 2, -1.25, 1.25), (3.0, 1, 6.0, 6.0)]
    )


def test_reading_revisions_compare_first_and_last_delivery(spark):
    temperatures_by_time = {
        "08:00": [20.0, 25.0, 23.0],
        "09:00": [20.0, 19.0],
        "10:00": [20.0, 20.0],
    }
    documents = [
        delivered(
            index,
            f"2024-03-06 1{index}:00",
            current_document(time=f"2024-03-05 {time}", temperature=value),
        )
        for time, values in temperatures_by_time.items()
        for index, value in enumerate(values)
    ]
    revisions_df = deliveries.reading_revisions(
        create_dataframe(spark, "current_docs", documents)
    )
    assert_rows_equal(
        revisions_df, [("Norland", date(2024, 3, 5), 3, 2, 2.0, 3.0, 7200)]
    )


def test_neighbour_check_flags_sensors_deviating_from_neighbour_median(spark):
    rows = [
        reading(city, temperature=value, humidity=0)
        for city, value in zip("ABCD", [10.0, 11.0, 18.5, 40.0])
    ]
    actual_df = sensors.neighbour_check(
        create_dataframe(spark, "readings", [*rows, reading("Far", latitud=11.0)])
    )
    expected = [
        ("A", 18.5, True),
        ("B", 18.5, False),
        ("C", 11.0, False),
        ("D", 11.0, True),
        ("Far", None, False),
    ]
    assert_rows_equal(actual_df.select(c.CITY, "neighbour_median", "suspect"), expected)


def test_approximate_distinct_counts_are_within_tolerance(spark, lake):
    sql = """
        SELECT
            ['day', 'month', NULL, 'all'][grouping(month, day) + 1] AS scope, coalesce(day, month) AS period_start,
            count(*) AS row_count, count(DISTINCT (ciudad, pais, fecha_hora_medicion, fuente_dato)) AS distinct_readings
        FROM (
            SELECT
                *, timezone('UTC', fecha_procesamiento_pipeline)::DATE AS day, date_trunc('month', day)::DATE AS month
            FROM readings WHERE COLUMNS(['ciudad', 'pais', 'fecha_hora_medicion', 'fuente_dato']) IS NOT NULL
        )
        GROUP BY ROLLUP (month, day)
    """
    exact, estimated = (
        {
            (row["scope"], row["period_start"], row["row_count"]): row[
                "distinct_readings"
            ]
            for row in to_records(result)
        }
        for result in (
            run_sql(lake, sql),
            queries.approx_distinct_readings(spark, lake),
        )
    )
    assert estimated.keys() == exact.keys()
    assert all(
        abs(estimated[period] - count) <= max(2, 0.03 * count)
        for period, count in exact.items()
    )


def test_daily_sketches_build_incrementally_and_count_reloaded_readings_once(
    spark, tmp_path
):
    for load_date in ("2024-03-06", "2024-03-07", "2024-03-07"):
        batch_df = create_dataframe(
            spark, "readings", [reading(fecha_procesamiento_pipeline=at(load_date))] * 2
        )
        sketches_df = profiles.build_daily_sketches(batch_df, str(tmp_path))
    expected_daily = [("day", date(2024, 3, day), 2, 1) for day in (6, 7)]
    assert_rows_equal(
        profiles.estimate_distinct(sketches_df),
        [*expected_daily, ("month", date(2024, 3, 1), 4, 1), ("all", None, 4, 1)],
    )


def test_approximate_quantiles_are_within_rank_error(spark, data_root):
    lake = str(data_root / "sf0.1")
    sql = "SELECT pais, descripcion_clima, list(potential ORDER BY potential) AS sorted FROM observations GROUP BY ALL"
    groups = {
        (row[c.COUNTRY], row[c.CONDITION]): row["sorted"]
        for row in to_records(run_sql(lake, sql, "observations"))
    }
    estimates = approx_potential_quantiles(spark, lake).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 5 * len(groups)
    for country, condition, percentile, count, potential in estimates:
        values = groups[country, condition]
        min_rank, max_rank = (
            (percentile / 100 + error) * len(values) for error in (-0.002, 0.002)
        )
        assert count == len(values)
        assert (
            values[max(math.floor(min_rank), 1) - 1]
            <= potential
            <= values[min(math.ceil(max_rank), count - 1)]
        )
