"""CLI commands. Each takes a Spark session and paths, and its docstring is used as the help text."""

import inspect
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meteolake import columns as c
from meteolake import schemas
from meteolake.catalog import Query, discover_queries
from meteolake.functions.times import ANY_ISO
from meteolake.models.forecasting import forecast_comparison
from meteolake.operators.observations import observations, source_labels
from meteolake.operators.units import convert_to_celsius
from meteolake.plans import backfill as backfilling
from meteolake.plans import (
    bronze,
    compaction,
    curation,
    gold,
    landing,
    merges,
    retention,
)
from meteolake.plans import silver as loads
from meteolake.quality import reconciliation, validation
from meteolake.sources.lake import read_with_schema, stream_with_schema
from meteolake.sources.raw import read_files, read_json, require_rows
from meteolake.sources.silver import read_silver
from meteolake.streaming import ingest, monitoring, potential


def load_current(
    spark: SparkSession,
    raw: str,
    silver: str,
    json_lines: bool = False,
    by_day: bool = False,
) -> None:
    """Overwrite silver from the current feed's JSON files. Fails without writing if they contain no rows.

    With --by-day, silver is partitioned by day instead of by city and day.
    """
    loads.load_current(spark, raw, silver, multi_line=not json_lines, by_day=by_day)


def load_compacted(spark: SparkSession, compacted: str, silver: str) -> None:
    """Overwrite silver from the current-feed documents written by compact-raw."""
    loads.store_current(
        compaction.read_compacted(spark, compacted, schemas.CURRENT_DOCUMENT), silver
    )


def load_history(
    spark: SparkSession,
    raw: str,
    silver: str,
    skip_inference: bool = False,
    by_day: bool = False,
    time_format: str | None = None,
) -> None:
    """Overwrite history silver from the history feed's exports, with one row per reading and weather condition.

    With --by-day, silver is partitioned by day instead of by city and day. --time-format is a Spark datetime
    pattern, or 'iso' for any ISO timestamp.
    """
    loads.load_history(
        spark, raw, silver, infer=not skip_inference, by_day=by_day, fmt=time_format
    )


def load_bronze(
    spark: SparkSession,
    root: str,
    current: str | None = None,
    history: str | None = None,
) -> None:
    """Load new raw files from one or both feeds into current_docs.parquet and history_docs.parquet.

    These tables under the root are the inputs to reload, upsert, merge-history, unify and publish-history.
    """
    if not (current or history):
        raise ValueError("Give --current, --history or both.")
    for feed, raw in (("current", current), ("history", history)):
        if raw:
            bronze.load_bronze(read_files(spark, raw), feed, root)


def ingest_responses(
    spark: SparkSession, responses: str, raw: str, silver: str
) -> None:
    """Land the valid documents from a table of API responses, then overwrite silver with them."""
    landing.ingest_responses(
        read_with_schema(spark, responses, "api_responses"), raw, silver
    )


def snapshot(spark: SparkSession, responses: str, staging: str, table: str) -> None:
    """Overwrite a table with the latest successful fetch for each requested location."""
    landing.take_snapshot(
        read_with_schema(spark, responses, "api_responses"), staging, table
    )


def ingest_new(
    spark: SparkSession,
    raw: str,
    silver: str,
    checkpoint: str,
    json_lines: bool = False,
    every: str | None = None,
) -> None:
    """Incrementally append new current-feed files to silver, processing each file once."""
    ingest.ingest_new(
        spark, raw, silver, checkpoint, multi_line=not json_lines, every=every
    )


def ingest_new_history(
    spark: SparkSession,
    raw: str,
    silver: str,
    checkpoint: str,
    every: str | None = None,
    time_format: str | None = None,
) -> None:
    """Incrementally append new history exports to history silver, processing each export once."""
    ingest.ingest_new_history(spark, raw, silver, checkpoint, every, time_format)


def reload(spark: SparkSession, documents: str, since: str, silver: str) -> None:
    """Rebuild the silver city-day partitions that received documents since an ISO timestamp (UTC by default)."""
    merges.reload_affected_partitions(
        read_with_schema(spark, documents, "current_docs"),
        _parse_timestamp(since),
        silver,
    )


def upsert(
    spark: SparkSession, documents: str, batch: str, table: str, quarantine: str
) -> None:
    """Upsert a named batch of current documents into a table keyed by location and reading time."""
    merges.upsert_current(
        read_with_schema(spark, documents, "current_docs"), batch, table, quarantine
    )


def merge_history(
    spark: SparkSession,
    documents: str,
    batch: str,
    table: str,
    quarantine: str,
    convert_kelvin: bool = False,
    time_format: str | None = None,
) -> None:
    """Merge a named batch of history documents into a table. Re-exported hours replace earlier versions."""
    merges.merge_exports(
        _read_history(spark, documents, convert_kelvin),
        batch,
        table,
        quarantine,
        time_format,
    )


def unify(
    spark: SparkSession,
    table: str,
    current: str | None = None,
    history: str | None = None,
) -> None:
    """Overwrite the rows of one or both feeds in the unified silver table."""
    if not (current or history):
        raise ValueError("Give --current, --history or both.")
    if current:
        loads.write_unified_current(
            read_with_schema(spark, current, "current_docs"), table
        )
    if history:
        loads.write_unified_history(
            read_with_schema(spark, history, "history_docs"), table
        )


def archive(spark: SparkSession, raw: str, files: str) -> None:
    """Copy a raw directory to a new table with one row per file, for use by the audits and compact-raw."""
    read_files(spark, raw).hint("rebalance").write.parquet(files)


def compact_raw(
    spark: SparkSession, files: str, compacted: str, unreadable: str
) -> None:
    """Compact a table of small raw files into a few JSON Lines files, and quarantine unreadable files."""
    compaction.compact_raw(
        read_with_schema(spark, files, "current_files"), compacted, unreadable
    )


def compact_silver(spark: SparkSession, silver: str) -> None:
    """Compact the small files in each city-day partition of a silver table without changing the data."""
    compaction.compact_partitions(spark, silver)


def audit_silver(
    spark: SparkSession, raw: str, silver: str, json_lines: bool = False
) -> None:
    """Reconcile each city-day in silver against the current feed's files, and fail on any row mismatch."""
    documents_df = read_json(
        spark, raw, schemas.CURRENT_DOCUMENT, multi_line=not json_lines
    )
    reconciliation.require_silver_matches(documents_df, read_silver(spark, silver))


def validate(
    spark: SparkSession, readings: str, root: str, observed: str = c.OBSERVED
) -> None:
    """Split stored readings into a clean table and a quarantine table with each row's rejection reasons."""
    with source_labels(observed):
        validation.validate(read_with_schema(spark, readings, "readings"), root)


def curate(
    spark: SparkSession, readings: str, root: str, observed: str = c.OBSERVED
) -> None:
    """Write valid, deduplicated readings with canonical spellings to the 'readings' table under the root."""
    with source_labels(observed):
        curation.curate(read_with_schema(spark, readings, "readings"), root)


def publish_gold(
    spark: SparkSession,
    readings: str,
    root: str,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
    archive: str | None = None,
) -> None:
    """Score stored readings and overwrite the three CSV reports. With --archive, expired days are included."""
    if archive:
        retention.publish_retained(spark, readings, archive, root, observed, predicted)
    else:
        gold.publish_reports(
            read_with_schema(spark, readings, "readings"), root, observed, predicted
        )


def publish_sources(
    spark: SparkSession,
    readings: str,
    root: str,
    sources: str | None = None,
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> None:
    """Overwrite the comparison report with one column per source. --sources selects a comma-separated subset."""
    source_names = sources.split(",") if sources else None
    gold.publish_source_comparison(
        read_with_schema(spark, readings, "readings"),
        root,
        source_names,
        observed,
        predicted,
    )


def publish_history(
    spark: SparkSession,
    documents: str,
    readings: str,
    root: str,
    convert_kelvin: bool = False,
) -> None:
    """Overwrite the daily and climate reports from history documents, looking up countries in stored readings."""
    history_df = _read_history(spark, documents, convert_kelvin)
    gold.publish_history_reports(
        history_df, read_with_schema(spark, readings, "readings"), root
    )


def publish_forecast(
    spark: SparkSession,
    readings: str,
    cutoff: str,
    root: str,
    observed: str = c.OBSERVED,
) -> None:
    """Overwrite the comparison report using the built-in forecast model, trained on the days before an ISO date.

    Fails without writing if there are no valid readings from the --observed source.
    """
    readings_df = read_with_schema(spark, readings, "readings")
    with source_labels(observed):
        require_rows(
            observations(readings_df),
            f"{readings} are sound and have the source {observed!r}",
        )
        report_df = forecast_comparison(readings_df, date.fromisoformat(cutoff))
    gold.write_reports({gold.COMPARISON_REPORT: report_df}, root)


def refresh_gold(
    spark: SparkSession, readings: str, batch: str, state: str, root: str
) -> None:
    """Update the best and worst days report from a named batch of new readings, without rereading earlier ones."""
    gold.refresh_best_worst_days(
        read_with_schema(spark, readings, "readings"), batch, state, root
    )


def run_lake(
    spark: SparkSession,
    raw: str,
    predictions: str,
    silver: str,
    root: str,
    json_lines: bool = False,
    observed: str = c.CURRENT_FEED,
    predicted: str = c.PREDICTED,
) -> None:
    """Overwrite silver from the current feed's files, then publish reports from silver and stored predictions."""
    documents_df = read_json(
        spark, raw, schemas.CURRENT_DOCUMENT, multi_line=not json_lines
    )
    gold.run_lake(
        documents_df,
        read_with_schema(spark, predictions, "readings"),
        silver,
        root,
        observed,
        predicted,
    )


def backfill(
    spark: SparkSession,
    current: str,
    history: str,
    readings: str,
    lake: str,
    root: str,
    time_format: str = ANY_ISO,
) -> None:
    """Merge both feeds' raw files, backfill the current feed's missing hours from history, and publish the reports.

    The stored readings supply locations for the history sites and predictions for the reports.
    """
    file_dfs = read_files(spark, current), read_files(spark, history)
    backfilling.backfill_from_history(
        *file_dfs,
        read_with_schema(spark, readings, "readings"),
        lake,
        root,
        time_format,
    )


def add_readings(
    spark: SparkSession, readings: str, batch: str, table: str, archive: str
) -> None:
    """Idempotently load a named batch of readings into a table whose expired days are archived."""
    retention.load_readings(
        read_with_schema(spark, readings, "readings"), batch, table, archive
    )


def expire(spark: SparkSession, table: str, archive: str, cutoff: str) -> None:
    """Replace stored readings from before an ISO cutoff date with daily summaries in an archive."""
    retention.expire_readings(spark, table, archive, date.fromisoformat(cutoff))


def stream_responses(
    spark: SparkSession,
    responses: str,
    silver: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append new API responses to silver, routing rejected ones to a quarantine table."""
    ingest.ingest_response_stream(
        stream_with_schema(spark, responses, "api_responses"),
        silver,
        quarantine,
        checkpoint,
        every,
    )


def stream_distinct(
    spark: SparkSession,
    documents: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append readings from new current documents to a table, skipping duplicates."""
    ingest.append_distinct_readings(
        stream_with_schema(spark, documents, "current_docs"), table, checkpoint, every
    )


def track_latest(
    spark: SparkSession,
    documents: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of the latest weather and energy potential for each location."""
    potential.track_latest_conditions(
        stream_with_schema(spark, documents, "current_docs"), table, checkpoint, every
    )


def track_daily(
    spark: SparkSession,
    readings: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of daily mean energy potential as readings arrive."""
    potential.track_daily_potential(
        stream_with_schema(spark, readings, "readings"), table, checkpoint, every
    )


def track_sliding(
    spark: SparkSession,
    readings: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
    observed: str = c.OBSERVED,
) -> None:
    """Maintain a table of energy potential per location over a 24-hour window that slides every six hours."""
    with source_labels(observed):
        potential.track_sliding_potential(
            stream_with_schema(spark, readings, "readings"), table, checkpoint, every
        )


def track_predictions(
    spark: SparkSession,
    documents: str,
    readings: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table that matches current documents to predicted readings by hour."""
    streams = stream_with_schema(spark, documents, "current_docs"), stream_with_schema(
        spark, readings, "readings"
    )
    potential.match_predictions(*streams, table, checkpoint, every)


def track_sessions(
    spark: SparkSession,
    documents: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of continuous reporting sessions per location and day."""
    monitoring.track_reporting_sessions(
        stream_with_schema(spark, documents, "current_docs"), table, checkpoint, every
    )


def watch_fetches(
    spark: SparkSession,
    responses: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Maintain a table of hourly fetch outcomes, and log an alert when most fetches in an hour fail."""
    monitoring.watch_fetch_health(
        stream_with_schema(spark, responses, "api_responses"), table, checkpoint, every
    )


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    using: str = "",
    observed: str = c.OBSERVED,
    predicted: str = c.PREDICTED,
) -> None:
    """Run a named query on a directory of lake tables. Writes a new Parquet table, or shows the first rows.

    Pass date and timestamp arguments as in --using 'first=2025-01-01 last=2025-01-31'.
    --observed and --predicted set the source labels used by checks, analyses and models.
    """
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; the command 'list' names them all."
        )
    with source_labels(observed, predicted):
        result_df = queries[name](
            spark, data_dir, **_parse_query_arguments(queries[name], using)
        )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _parse_query_arguments(query_fn: Query, using: str) -> dict[str, object]:
    """Parse ``name=value`` pairs as dates, timestamps or comma-separated timestamps, based on the query's signature."""
    parameters = dict(list(inspect.signature(query_fn).parameters.items())[2:])
    arguments = {}
    for name, _, text in (pair.partition("=") for pair in using.split()):
        if name not in parameters:
            raise ValueError(
                f"{query_fn.__name__} takes {', '.join(parameters) or 'nothing'}, not {name!r}."
            )
        if parameters[name].annotation is date:
            arguments[name] = date.fromisoformat(text)
        elif isinstance(parameters[name].default, tuple):
            arguments[name] = [_parse_timestamp(part) for part in text.split(",")]
        else:
            arguments[name] = _parse_timestamp(text)
    return arguments


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _read_history(spark: SparkSession, path: str, convert_kelvin: bool) -> DataFrame:
    documents_df = read_with_schema(spark, path, "history_docs")
    return (
        convert_to_celsius(documents_df).select(*documents_df.columns)
        if convert_kelvin
        else documents_df
    )


COMMANDS = (
    load_current,
    load_compacted,
    load_history,
    load_bronze,
    ingest_responses,
    snapshot,
    ingest_new,
    ingest_new_history,
    reload,
    upsert,
    merge_history,
    unify,
    archive,
    compact_raw,
    compact_silver,
    audit_silver,
    validate,
    curate,
    publish_gold,
    publish_sources,
    publish_history,
    publish_forecast,
    refresh_gold,
    run_lake,
    backfill,
    add_readings,
    expire,
    stream_responses,
    stream_distinct,
    track_latest,
    track_daily,
    track_sliding,
    track_predictions,
    track_sessions,
    watch_fetches,
    query,
)
