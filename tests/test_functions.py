"""Tests for column expressions."""

import json
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from meteolake import schemas
from meteolake.functions import geo, json_text, measures, times
from meteolake.functions.nested import conform_to_type
from tests.support import at, great_circle_km, to_records


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [
        row["result"]
        for row in to_records(df.select(function(F.col("value")).alias("result")))
    ]


def assert_function_outputs(spark, function, cases: dict, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_iso_timestamps_default_to_utc_without_offset(spark):
    valid = [
        "2024-03-05 09:05",
        "2024-03-05 9:05",
        "2024-03-05T09:05:00",
        "2024-03-05T09:05Z",
        "2024-03-05T04:05:00-05:00",
        "2024-03-05 4:05-05",
        "2024-03-05T14:35:00.000+0530",
    ]
    invalid = [
        "2024-03-05 25:00",
        "2024-02-30 10:00",
        "05/03/2024 09:05",
        "2024-03-05",
        "2024",
        "9:05",
        "now",
        "",
    ]
    invalid += ["2024-03-05 24:00", "2024-03-05 09:60", "2024-03-05 09:05:60", None]
    assert_function_outputs(
        spark,
        times.parse_timestamp,
        dict.fromkeys(valid, at("2024-03-05 09:05")) | dict.fromkeys(invalid),
    )


def test_timestamps_in_session_timezone_gaps_and_overlaps_parse_as_utc(spark):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
        "1969-12-31 23:59:59",
        "1582-10-10 00:00:00",
    ]
    for parse in (times.parse_timestamp, times.parse_export_time):
        assert_function_outputs(spark, parse, {text: at(text) for text in timestamps})
    assert_function_outputs(
        spark,
        times.parse_timestamp,
        {f"{text}.250": at(f"{text}.250") for text in timestamps},
    )


def test_parse_timestamp_accepts_custom_format(spark):
    cases = {"2024-03-05 11:00:00 +0100 UTC": at("2024-03-05 10:00"), "junk": None}
    assert_function_outputs(
        spark,
        lambda column: times.parse_timestamp(column, "yyyy-MM-dd HH:mm:ss Z 'UTC'"),
        cases,
    )


def test_parse_export_time_accepts_only_export_format(spark):
    valid = ["2024-03-05 10:00:00", "2024-03-05 10:00:00 +0000 UTC"]
    invalid = [
        "2024-03-05 10:00",
        "2024-03-05 10:00:00 +0100 UTC",
        "2024-02-30 10:00:00",
        "pending",
        None,
    ]
    assert_function_outputs(
        spark,
        times.parse_export_time,
        dict.fromkeys(valid, at("2024-03-05 10:00")) | dict.fromkeys(invalid),
    )


def test_parse_date_ignores_time_suffix(spark):
    valid = [
        "2024-03-05",
        "2024-03-05 25:00",
        "2024-03-05T23:30:00-05:00",
        "2024-03-05 10:00:00 +0000 UTC",
    ]
    invalid = ["2024-02-30 10:00", "2024-03-055", "2024", "junk", "", None]
    assert_function_outputs(
        spark,
        times.parse_date,
        dict.fromkeys(valid, date(2024, 3, 5)) | dict.fromkeys(invalid),
    )


def test_utc_hour_and_date_round_down_before_and_after_epoch(spark):
    pre_epoch = at("1969-12-31 23:59:59.999999")
    post_epoch = at("2024-03-10 00:59:59")
    assert_function_outputs(
        spark,
        times.utc_hour,
        {pre_epoch: at("1969-12-31 23:00"), post_epoch: at("2024-03-10 00:00")},
        "timestamp",
    )
    assert_function_outputs(
        spark,
        times.utc_date,
        {pre_epoch: date(1969, 12, 31), post_epoch: date(2024, 3, 10)},
        "timestamp",
    )


def test_temperatures_round_half_away_from_zero(spark):
    assert_function_outputs(
        spark,
        measures.round_temperature,
        {1.005: 1.01, -0.125: -0.13, 21.456: 21.46, None: None},
        "double",
    )
    assert_function_outputs(
        spark, measures.round_temperature, {"1.005": 1.01, "n/a": None}
    )


def test_rounding_to_nine_decimals_removes_floating_point_error(spark):
    cases = {0.1 + 0.2: 0.3, 0.300000001: 0.300000001, -1e300: -1e300, None: None}
    assert_function_outputs(spark, measures.nine_decimals, cases, "double")


def test_distance_handles_antimeridian_and_poles(spark):
    point_pairs = [
        (0.0, 179.9, 0.0, -179.9),
        (89.9, 0.0, 89.9, 180.0),
        (10.0, 20.0, -10.0, -160.0),
        (5.0, 5.0, 5.0, 5.0),
    ]
    actual = evaluate(
        spark,
        lambda coords: geo.distance_km(*(coords[i] for i in range(4))),
        point_pairs,
        "array<double>",
    )
    assert actual == pytest.approx(
        [great_circle_km(coords[:2], coords[2:]) for coords in point_pairs]
    )


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def generate_malformed_json():
    """Generate fuzz inputs from synthetic JSON by truncating, deleting characters and inserting random tokens."""
    rng = random.Random(3)
    seeds = [
        '{"a": {"b": [1, 2.5e3, null], "c": "x\\"]}"}, "a": true}',
        ' [{"a": {}}, {"b": []}]\n',
        "{}",
        "[]",
    ]
    tokens = [
        *"{}[],:\"'\\ \n\t0-.",
        "null",
        "NaN",
        "{}",
        ",{}",
        "],[",
        "//",
        "\x00",
        "\xa0",
    ]
    samples = {
        *seeds,
        "{'a': 1}",
        '{"a": 01}',
        '{"a": 1,}',
        '[{}, "{}"]',
        "[[{}]]",
        "{},{}]",
        "[{}],[{}]]",
        "",
    }
    for _ in range(4000):
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *tokens])
                + text[offset + rng.choice([0, 0, 1, 3, 99]) :]
            )
        samples.add(text)
    return sorted(samples)


def test_json_validation_matches_strict_parser(spark):
    parsed_values = {
        text: parse_strict_json(text) for text in generate_malformed_json()
    }
    object_cases = {
        text: isinstance(value, dict) for text, value in parsed_values.items()
    }
    array_cases = {
        text: isinstance(value, list)
        and all(isinstance(element, dict) for element in value)
        for text, value in parsed_values.items()
    }
    assert_function_outputs(
        spark, json_text.is_json_object, object_cases | {None: False}
    )
    assert_function_outputs(
        spark, json_text.is_json_object_array, array_cases | {None: False}
    )


def test_envelope_is_single_line_and_preserves_document(spark):
    document = {"text": "two\nlines", "none": None, "big": 2**70}
    df = spark.createDataFrame(
        [('a "b"}', json.dumps(document, indent=2))], "label string, body string"
    )
    (line,) = df.select(json_text.wrap_in_envelope(F.col("body"), "label")).first()
    assert "\n" not in line
    assert json.loads(line) == {"label": 'a "b"}', "document": document}


@pytest.mark.parametrize(
    ("kind", "value", "expected"),
    [
        (
            "struct<n: bigint, x: bigint, extra: string>",
            (2, 7, "gone"),
            {"x": 7.0, "n": 2},
        ),
        ("struct<x: string, n: double>", ("1e1", 61.5), {"x": 10.0, "n": None}),
        ("struct<x: string, n: string>", ("1d", "61.0"), {"x": None, "n": 61}),
        ("struct<n: string>", (str(2**53 + 1),), {"x": None, "n": 2**53 + 1}),
        ("struct<n: string>", ("61.5",), {"x": None, "n": None}),
        ("struct<x: boolean>", (True,), {"x": None, "n": None}),
        ("string", '{"x": "2.5", "n": 3}', {"x": 2.5, "n": 3}),
        ("string", "none", None),
        ("array<int>", [1], None),
    ],
)
def test_conform_to_type_handles_schema_drift(spark, kind, value, expected):
    source_type = DataType.fromDDL(kind)
    target_type = schemas.struct(x=schemas.DOUBLE, n=schemas.LONG)
    assert evaluate(
        spark,
        lambda column: conform_to_type(column, source_type, target_type),
        [value],
        kind,
    ) == [expected]
