"""Test helpers for building small input datasets and comparing results."""

import io
import json
import math
import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timezone
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from meteolake import columns as c
from meteolake import crosscheck
from meteolake.sources.lake import TABLE_SCHEMAS

# Synthetic city names that cannot be used directly as partition directory names.
UNSAFE_PARTITION_VALUES = (
    "Ж" * 150,
    "a" * 249,
    "%" * 90,
    "x._COPYING_",
    "__HIVE_DEFAULT_PARTITION__",
    "nul\x00",
    "sha256-0",
)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def reading(
    city="Alba", time="2024-03-05 10:00", temperature=20.0, humidity=50, **others
) -> dict:
    """Build a valid observed reading, with optional column overrides."""
    time = at(time) if isinstance(time, str) else time
    return {
        c.CITY: city,
        c.REGION: "Coast",
        c.COUNTRY: "Norland",
        c.LATITUDE: 10.0,
        c.LONGITUDE: 20.0,
        c.MEASURED_AT: time,
        c.DAY: time.date(),
        c.TEMPERATURE: temperature,
        c.HUMIDITY: humidity,
        c.PRESSURE: 1013.0,
        c.CONDITION: "Clear",
        c.LOADED_AT: time,
        c.SOURCE: c.OBSERVED,
    } | others


def current_document(
    city="Alba", time="2024-03-05 10:00", temperature=20.0, humidity=50, **location
) -> dict:
    """Build a raw document for the current feed."""
    return {
        "location": {
            "name": city,
            "region": "Coast",
            "country": "Norland",
            "lat": 10.0,
            "lon": 20.0,
        }
        | location,
        "current": {
            "last_updated": time,
            "temp_c": temperature,
            "humidity": humidity,
            "pressure_mb": 1013.0,
            "condition": {"text": "Clear"},
        },
    }


def history_document(
    city="Alba",
    time="2024-03-05 10:00:00",
    temperature=20.0,
    conditions=("mist",),
    **others,
) -> dict:
    """Build a raw document for the history feed."""
    return {
        "dt_iso": time,
        "city_name": city,
        "lat": 10.0,
        "lon": 20.0,
        "main": {"temp": temperature, "humidity": 50, "pressure": 1013},
        "weather": [
            {"main": condition.title(), "description": condition}
            for condition in conditions
        ],
    } | others


def delivered(doc_id: int, landed_at: str, document: dict) -> dict:
    """Build a bronze table row by adding ingestion metadata to a document."""
    return {"doc_id": doc_id, "landed_at": at(landed_at)} | document


def response(
    response_id: int,
    status=200,
    body=None,
    fetched_at="2024-03-05 10:00",
    place="Alba, Norland",
) -> dict:
    """Build an API response row for a first fetch attempt. A dict body is serialized as JSON."""
    return {
        "response_id": response_id,
        "place_query": place,
        "run_at": at(fetched_at),
        "attempt": 1,
        "fetched_at": at(fetched_at),
        "status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the schema of the named lake table."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def create_dataframe(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named lake table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_lake(directory: Path, **tables: list[dict]) -> str:
    """Write a lake with the given rows and return its path. Omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def write_files(directory: Path, **files) -> str:
    """Write raw JSON files: strings verbatim, other values as indented JSON."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        text = content if isinstance(content, str) else json.dumps(content, indent=4)
        (directory / f"{name}.json").write_text(text, encoding="utf-8")
    return str(directory)


def list_data_files(table_path) -> set[str]:
    """Return the paths of a table's Parquet files, relative to the table root."""
    return {
        str(path.relative_to(table_path))
        for path in Path(table_path).glob("[!_.]*/**/*.parquet")
    }


def run_sql(lake: str, sql: str, uses: str | None = None) -> pa.Table:
    """Run DuckDB SQL against a lake's tables and the SQL library statements named in ``uses``."""
    sql = crosscheck.complete(f"-- uses: {uses}\n{sql}") if uses else sql
    with duckdb.connect() as connection:
        for table_path in Path(lake).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a result as a list of dicts with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def written_plans(spark) -> Iterator[list[str]]:
    """Capture the plan of every DataFrame written in a ``with`` block, including intermediate tables."""
    plans, dataframe_class = [], type(spark.range(0))
    original_getter = dataframe_class.write.fget

    def capture_plan_and_get_writer(df):
        plans.append(get_query_plan(df))
        return original_getter(df)

    with patch.object(dataframe_class, "write", property(capture_plan_and_get_writer)):
        yield plans


@cache
def run_once(query, spark, lake: str) -> tuple[pa.Table, str]:
    """Return a named query's result and the plans of all its steps, cached for reuse across tests."""
    with written_plans(spark) as plans:
        result_df = query(spark, lake)
    plans.append(get_query_plan(result_df))
    return result_df.toArrow(), "\n".join(plans)


def assert_query_matches_sql(query, spark, lake: str) -> None:
    """Assert that a named query returns the same schema and rows as its reference SQL."""
    assert_result_matches_sql(
        query(spark, lake).toArrow(), crosscheck.load_query_sql(query), lake
    )


def assert_result_matches_sql(actual: pa.Table, sql: str, lake: str) -> None:
    """Assert that a result matches the schema and rows returned by a SQL statement."""
    if crosscheck.omits_load_time(sql):
        assert actual[c.LOADED_AT].null_count == 0
        actual = actual.drop_columns(c.LOADED_AT)
    expected = run_sql(lake, sql)
    assert _schema_signature(actual) == _schema_signature(expected)
    assert_rows_equal(actual, expected)


def great_circle_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in km between two (lat, lon) points from their chord length."""

    def to_unit_vector(point):
        lat, lon = map(math.radians, point)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(min(1, math.dist(to_unit_vector(a), to_unit_vector(b)) / 2))
    )


def connected_components(nodes, edges) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r", tz=.*|(?<=list<)\w+: ", "", str(field.type)))
        for field in table.schema
    ]


def _to_tuples(rows) -> list[tuple]:
    rows = to_records(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def _sort_key(row: tuple):
    non_floats = (value for value in row if not isinstance(value, float))
    exact_values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in non_floats
    ]
    return repr(exact_values), [
        f"{round(value, 7) + 0.0}" if isinstance(value, float) else "" for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
