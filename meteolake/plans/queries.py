"""Batch jobs that run on a directory of lake tables. Each writes to scratch storage and returns its output."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake import columns as c
from meteolake import schemas
from meteolake.operators import reports
from meteolake.operators.normalize import normalize_current
from meteolake.plans import (
    backfill,
    bronze,
    compaction,
    curation,
    gold,
    landing,
    merges,
    retention,
    silver,
)
from meteolake.sources.lake import read_table, split_by_time
from meteolake.sources.scratch import scratch_path
from meteolake.sources.silver import read_silver, read_silver_days, write_silver

UTC = timezone.utc


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load: validate responses, land the accepted documents and transform them to silver."""
    table_path = scratch_path(spark, "silver")
    landing.ingest_responses(
        read_table(spark, data_dir, "api_responses"),
        scratch_path(spark, "raw"),
        table_path,
    )
    return read_silver(spark, table_path)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load as a snapshot, keeping only the latest successful fetch per requested place."""
    table_path = scratch_path(spark, "snapshot")
    landing.take_snapshot(
        read_table(spark, data_dir, "api_responses"),
        scratch_path(spark, "staging"),
        table_path,
    )
    return read_silver(spark, table_path, landing.SNAPSHOT_SCHEMA)


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's outcome and, if accepted, its parsed fields. Rejected responses are stored separately."""
    stored = landing.write_responses_by_outcome(
        read_table(spark, data_dir, "api_responses"), scratch_path(spark, "responses")
    )
    flattened = stored.select("response_id", "outcome", "location.*", "current.*")
    return flattened.withColumn("condition_text", F.col("condition.text")).drop(
        "condition"
    )


def scan_silver_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 27),
    end_date: date = date(2024, 3, 29),
) -> DataFrame:
    """Write the current feed to silver and read back only the given date range."""
    table_path = scratch_path(spark, "silver")
    write_silver(
        normalize_current(read_table(spark, data_dir, "current_docs")), table_path
    )
    return read_silver_days(spark, table_path, start_date, end_date)


def unify_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds to one silver table with a shared schema, without either overwriting the other."""
    table_path = scratch_path(spark, "unified")
    silver.write_unified_current(
        read_table(spark, data_dir, "current_docs"), table_path
    )
    silver.write_unified_history(
        read_table(spark, data_dir, "history_docs"), table_path
    )
    return silver.read_unified(spark, table_path)


def reload_partitions(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2024, 3, 30, tzinfo=UTC),
    reloaded_at: datetime = datetime(2024, 4, 5, tzinfo=UTC),
) -> DataFrame:
    """Load silver as of ``loaded_at``, then reload only the city-day partitions affected by later documents."""
    documents = read_table(spark, data_dir, "current_docs")
    table_path = scratch_path(spark, "silver")
    initial_documents, _ = split_by_time(documents, "landed_at", [loaded_at])
    write_silver(
        normalize_current(initial_documents, at=loaded_at, keep=["doc_id"]), table_path
    )
    merges.reload_affected_partitions(documents, loaded_at, table_path, at=reloaded_at)
    return read_silver(spark, table_path, schemas.TRACED_SILVER)


def upsert_silver(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2024, 3, 29, tzinfo=UTC),),
) -> DataFrame:
    """Upsert current documents in batches, keeping one row per place and reading time."""
    table_path = scratch_path(spark, "silver")
    quarantine_path = scratch_path(spark, "quarantine")
    for index, batch in enumerate(
        split_by_time(read_table(spark, data_dir, "current_docs"), "landed_at", cuts)
    ):
        merged = merges.upsert_current(
            batch, f"batch-{index}", table_path, quarantine_path
        )
    return merged


def merge_history_exports(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2024, 3, 26, tzinfo=UTC),),
) -> DataFrame:
    """Merge history exports in batches, so that a re-exported hour replaces all its earlier rows."""
    table_path = scratch_path(spark, "history")
    quarantine_path = scratch_path(spark, "quarantine")
    for index, batch in enumerate(
        split_by_time(read_table(spark, data_dir, "history_docs"), "landed_at", cuts)
    ):
        merged = merges.merge_exports(
            batch, f"batch-{index}", table_path, quarantine_path
        )
    return merged


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw layer's small pretty-printed files into a few splittable JSON Lines files."""
    files = read_table(spark, data_dir, "current_files")
    return compaction.compact_raw(
        files, scratch_path(spark, "raw"), scratch_path(spark, "unreadable")
    )


def compact_silver(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (
        datetime(2024, 3, 27, 12, tzinfo=UTC),
        datetime(2024, 3, 30, 12, tzinfo=UTC),
    ),
) -> DataFrame:
    """Append the current feed to silver in batches, compact it, and return file statistics per city-day partition."""
    table_path = scratch_path(spark, "silver")
    for batch in split_by_time(
        read_table(spark, data_dir, "current_docs"), "landed_at", cuts
    ):
        merges.append_current(batch, table_path)
    return compaction.compact_partitions(spark, table_path, schemas.SILVER)


def report_best_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each place's best and worst day by energy potential, with that day's weather."""
    report = reports.best_worst_days(read_table(spark, data_dir, "readings"))
    return gold.publish_report(
        report, scratch_path(spark, "gold"), gold.BEST_WORST_REPORT
    )


def report_climate_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean and minimum potential per weather condition and country."""
    report = reports.climate_potential(read_table(spark, data_dir, "readings"))
    return gold.publish_report(report, scratch_path(spark, "gold"), gold.CLIMATE_REPORT)


def report_prediction_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish observed versus predicted potential per place and day."""
    return gold.publish_comparison(
        read_table(spark, data_dir, "readings"), scratch_path(spark, "gold")
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three reports from a single scan of the readings, and return the published rows."""
    root = scratch_path(spark, "gold")
    gold.publish_reports(read_table(spark, data_dir, "readings"), root)
    return gold.read_reports(spark, root)


def raw_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw documents and stored predictions, and return the comparison report."""
    documents, readings = (
        read_table(spark, data_dir, name) for name in ("current_docs", "readings")
    )
    published = gold.run_lake(
        documents, readings, scratch_path(spark, "silver"), scratch_path(spark, "gold")
    )
    return published[gold.COMPARISON_REPORT]


def history_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history reports, assigning each site its nearest place's country, and return the climate report."""
    history, readings = (
        read_table(spark, data_dir, name) for name in ("history_docs", "readings")
    )
    return gold.publish_history_reports(history, readings, scratch_path(spark, "gold"))[
        gold.CLIMATE_REPORT
    ]


def refresh_gold(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[datetime] = (datetime(2024, 3, 25, tzinfo=UTC),),
) -> DataFrame:
    """Incrementally refresh the best and worst days report, and return the diff for the last batch."""
    state_path = scratch_path(spark, "state")
    root = scratch_path(spark, "gold")
    for index, batch in enumerate(
        split_by_time(read_table(spark, data_dir, "readings"), c.LOADED_AT, cuts)
    ):
        changes = gold.refresh_best_worst_days(
            batch, f"batch-{index}", state_path, root
        )
    return changes


def curate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid, deduplicated readings with normalized city and condition spellings."""
    return curation.curate(
        read_table(spark, data_dir, "readings"), scratch_path(spark, "curated")
    )


def publish_curated_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports from curated readings, and show which best and worst days were caused by bad records."""
    readings = read_table(spark, data_dir, "readings")
    return curation.publish_curated_reports(
        readings, scratch_path(spark, "curated"), scratch_path(spark, "gold")
    )


def raw_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both feeds' landed files into the document tables used by merges, reloads and history reports."""
    root = scratch_path(spark, "bronze")
    tables = (
        bronze.load_bronze(read_table(spark, data_dir, f"{feed}_files"), feed, root)
        for feed in bronze.FEED_SCHEMAS
    )
    return bronze.union_feeds(*tables)


def backfill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on both feeds' files, backfill missing hours from history, and return daily coverage by feed."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("current_files", "history_files", "readings")
    )
    backfilled = backfill.backfill_from_history(
        *inputs, scratch_path(spark, "lake"), scratch_path(spark, "gold")
    )
    return backfill.compute_coverage(backfilled)


def publish_source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comparison with one column per source found, and return the stored report unpivoted."""
    return gold.publish_source_comparison(
        read_table(spark, data_dir, "readings"), scratch_path(spark, "gold")
    )


def expire_silver(
    spark: SparkSession,
    data_dir: str,
    split_at: datetime = datetime(2024, 3, 1, tzinfo=UTC),
    first_cutoff: date = date(2024, 2, 23),
    second_cutoff: date = date(2024, 3, 25),
) -> DataFrame:
    """Load readings in two batches, archive expired days as summaries after each, and return both storage tiers."""
    table_path = scratch_path(spark, "silver")
    archive_path = scratch_path(spark, "archive")
    batches = split_by_time(
        read_table(spark, data_dir, "readings"), c.LOADED_AT, [split_at]
    )
    for index, (batch, cutoff) in enumerate(
        zip(batches, (first_cutoff, second_cutoff))
    ):
        retention.load_readings(batch, f"load-{index}", table_path, archive_path)
        retention.expire_readings(spark, table_path, archive_path, cutoff)
    return retention.read_tiers(spark, table_path, archive_path)
