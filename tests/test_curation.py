"""Tests for repairing and cleaning readings, using datasets small enough to verify by hand."""

from datetime import date

from meteolake import columns as c
from meteolake.operators.units import convert_to_celsius
from meteolake.plans import curation, gold
from tests.support import (
    assert_rows_equal,
    at,
    delivered,
    create_dataframe,
    history_document,
    reading,
)


def test_converts_only_majority_kelvin_exports(spark):
    exports = {
        "2024-03-06": [291.15, 273.155, 5.0, -999.0, None],
        "2024-03-07": [18.0, 19.0, 291.15],
    }
    documents = [
        delivered(0, landed_at, history_document(None, temperature=temperature))
        for landed_at, temperatures in exports.items()
        for temperature in temperatures
    ]
    converted_df = convert_to_celsius(
        create_dataframe(spark, "history_docs", documents)
    ).select("main.temp", "was_kelvin")
    unchanged_rows = [
        (temperature, False) for temperature in (5.0, -999.0, None, 18.0, 19.0, 291.15)
    ]
    assert_rows_equal(converted_df, [(18.0, True), (0.005, True), *unchanged_rows])


def test_reload_with_spelling_variant_replaces_original_reading(spark, tmp_path):
    later_load = {c.LOADED_AT: at("2024-03-09")}
    unrelated_rows = [
        reading(time="2024-03-05 11:00"),
        reading(latitud=10.1),
        reading("ALBA", pais="Surland"),
    ]
    rows = [
        reading(),
        reading("ALBA ", temperature=19.0, descripcion_clima="clear", **later_load),
        *unrelated_rows,
    ]
    assert_rows_equal(
        curation.curate(create_dataframe(spark, "readings", rows), str(tmp_path)),
        [reading(temperature=19.0, **later_load), *unrelated_rows],
    )


def test_invalid_reload_does_not_replace_valid_reading(spark, tmp_path):
    rows = [
        reading(descripcion_clima=" "),
        reading(humidity=255, fecha_procesamiento_pipeline=at("2024-03-09")),
    ]
    assert_rows_equal(
        curation.curate(create_dataframe(spark, "readings", rows), str(tmp_path)),
        [reading(descripcion_clima=None)],
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/validated/verdict=quarantine")
    assert_rows_equal(quarantine_df.select("reasons"), [("bad_humidity",)])


def test_reports_entries_removed_by_curation(spark, tmp_path):
    rows = [
        reading(),
        reading(time="2024-03-05 11:00"),
        reading("ALBA"),
        reading(None),
        reading("Brea", humidity=255),
    ]
    changes_df = curation.publish_curated_reports(
        create_dataframe(spark, "readings", rows), f"{tmp_path}/c", f"{tmp_path}/gold"
    )
    removed_rows = [
        (city, None, potential, "removed")
        for city, potential in [("ALBA", 15.0), (None, 15.0), ("Brea", -5.5)]
    ]
    actual_df = changes_df.select(c.CITY, c.DAILY_MEAN, "previous_potential", "change")
    assert_rows_equal(actual_df, [("Alba", 15.0, 15.0, "kept"), *removed_rows])


def test_worst_day_excludes_sentinel_values(spark, tmp_path):
    rows = [
        reading(time=f"2024-03-0{day} 10:00", temperature=value)
        for day, value in enumerate([30, 10, -999], 1)
    ]
    changes_df = curation.publish_curated_reports(
        create_dataframe(spark, "readings", rows), f"{tmp_path}/c", f"{tmp_path}/gold"
    )
    assert_rows_equal(
        changes_df.select(c.DAY_TYPE, c.DAY, "previous_potential", "change"),
        [
            (c.BEST_DAY, date(2024, 3, 1), 25.0, "kept"),
            (c.WORST_DAY, date(2024, 3, 2), -1004.0, "moved"),
        ],
    )
    assert (
        gold.read_reports(spark, f"{tmp_path}/gold").select("report").distinct().count()
        == 3
    )
