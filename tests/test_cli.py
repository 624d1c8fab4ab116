"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meteolake import columns as c
from meteolake.catalog import discover_queries
from meteolake.cli import main
from meteolake.commands import COMMANDS
from meteolake.plans import gold
from tests.support import (
    assert_rows_equal,
    current_document,
    history_document,
    write_files,
)

# Arguments for each command. Uppercase names are path placeholders; OUT is the output directory it must populate.
INVOCATIONS = [
    "load-current CURRENT_RAW OUT",
    "load-history HISTORY_RAW OUT --skip-inference --by-day",
    "load-bronze OUT --current CURRENT_RAW --history HISTORY_RAW",
    "ingest-responses API_RESPONSES OTHER OUT",
    "snapshot API_RESPONSES OTHER OUT",
    "ingest-new CURRENT_RAW OUT CHECKPOINT; audit-silver CURRENT_RAW OUT",
    "ingest-new-history HISTORY_RAW OUT CHECKPOINT",
    "reload CURRENT_DOCS 2024-03-31 OUT",
    "upsert CURRENT_DOCS monday OUT OTHER",
    "merge-history HISTORY_DOCS monday OUT OTHER; merge-history HISTORY_DOCS tuesday OUT OTHER --convert-kelvin",
    "unify OUT --current CURRENT_DOCS --history HISTORY_DOCS",
    "compact-raw CURRENT_FILES OUT OTHER",
    "archive CURRENT_RAW FILES; compact-raw FILES LINES OTHER; load-compacted LINES OUT",
    "load-history HISTORY_RAW OUT; compact-silver OUT",
    "validate READINGS OUT",
    "curate READINGS OUT",
    "publish-gold READINGS OUT",
    "publish-sources READINGS OUT --sources API,Model,Volunteer",
    "publish-history HISTORY_DOCS READINGS OUT",
    "publish-forecast READINGS 2024-03-15 OUT",
    "refresh-gold READINGS monday OTHER OUT",
    "run-lake CURRENT_RAW READINGS OTHER OUT",
    "backfill CURRENT_RAW HISTORY_RAW READINGS OTHER OUT",
    "add-readings READINGS monday FILES OTHER; expire FILES OTHER 2024-03-30; publish-gold FILES OUT --archive OTHER",
    "stream-responses API_RESPONSES OUT OTHER CHECKPOINT",
    "stream-distinct CURRENT_DOCS OUT CHECKPOINT",
    "track-latest CURRENT_DOCS OUT CHECKPOINT",
    "track-daily READINGS OUT CHECKPOINT",
    "track-sliding READINGS OUT CHECKPOINT",
    "track-predictions CURRENT_DOCS READINGS OUT CHECKPOINT",
    "track-sessions CURRENT_DOCS OUT CHECKPOINT",
    "watch-fetches API_RESPONSES OUT CHECKPOINT",
    "query rank_days LAKE --output OUT",
    "query upsert_silver LAKE --output OUT --using cuts=2024-03-27,2024-03-28T12:00+01:00",
]


def test_invocations_cover_all_commands():
    covered_commands = {
        line.split()[0] for invocation in INVOCATIONS for line in invocation.split(";")
    }
    assert covered_commands == {
        command.__name__.replace("_", "-") for command in COMMANDS
    }


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("invocation", INVOCATIONS)
def test_command_writes_non_empty_output(data_root, tmp_path, invocation):
    paths = {
        path.stem.upper(): path for path in (data_root / "sf0.001").glob("*.parquet")
    }
    paths |= {
        name: tmp_path / name
        for name in ("OUT", "OTHER", "FILES", "LINES", "CHECKPOINT")
    }
    paths["LAKE"] = data_root / "sf0.001"
    paths["CURRENT_RAW"] = write_files(tmp_path / "current", file=current_document())
    paths["HISTORY_RAW"] = write_files(tmp_path / "history", file=history_document())
    for line in invocation.split(";"):
        assert main([str(paths.get(arg, arg)) for arg in line.split()]) == 0
    assert sum(map(stored_rows, paths["OUT"].rglob("part-*"))) > 0


def stored_rows(file: Path) -> int:
    if file.suffix == ".parquet":
        return pq.read_metadata(file).num_rows
    return len(file.read_bytes().splitlines()) - (file.suffix == ".csv")


def test_processes_both_feeds_end_to_end(spark, tmp_path):
    def run_command(command):
        return main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])

    days = range(1, 6)
    current_docs = [
        current_document(time=f"2024-03-0{day} 10:00", temperature=10.0 + day)
        for day in days
    ]
    write_files(tmp_path / "current", first=current_docs, again=current_docs[0])
    write_files(
        tmp_path / "history", file=history_document(conditions=["rain", "mist"])
    )
    commands = [
        "load-bronze @lake --current @current --history @history",
        "upsert @lake/current_docs.parquet all @merged @rejects",
        "reload @lake/current_docs.parquet 2000-01-01 @lake/readings.parquet",
        f"query daily_weather_summary @lake --output @summary --observed {c.CURRENT_FEED}",
        f"publish-forecast @lake/readings.parquet 2024-03-05 @gold --observed {c.CURRENT_FEED}",
        "publish-history @lake/history_docs.parquet @lake/readings.parquet @gold",
        "load-history @history @history-silver",
    ]
    assert list(map(run_command, commands)) == [0] * len(commands)
    assert run_command("publish-forecast @lake/readings.parquet 2024-03-05 @gold") == 1
    assert (
        run_command("publish-history @history-silver @lake/readings.parquet @gold") == 1
    )

    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/merged").select(c.TEMPERATURE),
        [(10.0 + day,) for day in days],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/summary").select("mean_potential"),
        [(5.0 + day,) for day in days],
    )
    reports_df = gold.read_reports(spark, f"{tmp_path}/gold")
    assert_rows_equal(
        reports_df.dropna(subset=c.DIFFERENCE).select(c.OBSERVED_POTENTIAL), [(10.0,)]
    )
    climate_df = reports_df.select(
        c.CONDITION, c.CLIMATE_COUNTRY, c.CLIMATE_MEAN
    ).dropna()
    assert_rows_equal(
        climate_df, [("rain", "Norland", 15.0), ("mist", "Norland", 15.0)]
    )


def test_load_and_publish_builds_gold_from_raw_files(spark, tmp_path):
    raw_path = write_files(tmp_path / "raw", file=current_document("007"))
    silver_path = tmp_path / "s"
    gold_path = tmp_path / "g"
    assert main(["load-current", raw_path, str(silver_path)]) == 0
    assert (
        main(
            [
                "publish-gold",
                str(silver_path),
                str(gold_path),
                "--observed",
                c.CURRENT_FEED,
            ]
        )
        == 0
    )
    assert_rows_equal(
        gold.read_reports(spark, str(gold_path))
        .select(c.CITY, c.OBSERVED_POTENTIAL)
        .dropna(),
        [("007", 15.0)],
    )


def test_query_accepts_only_declared_date_parameters(spark, sample_lake, tmp_path):
    command = [
        "query",
        "scan_silver_range",
        sample_lake,
        "--output",
        str(tmp_path / "day"),
        "--using",
    ]
    assert main([*command, "cutoff=2024-03-25"]) == 1
    assert main([*command, "first=2024-03-25 last=2024-03-25"]) == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "day")).select(c.DAY).distinct(),
        [(date(2024, 3, 25),)],
    )


def test_failed_job_exits_with_code_one(tmp_path):
    raw_path = write_files(tmp_path / "raw", none="[]")
    command = [
        sys.executable,
        "-m",
        "meteolake",
        "load-current",
        raw_path,
        tmp_path / "s",
    ]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "No rows in the current feed" in process.stderr
    assert not (tmp_path / "s").exists()


def test_list_command_describes_every_query(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)
