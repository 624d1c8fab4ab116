"""Ingest fetched API responses into the raw layer and load them into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake import schemas
from meteolake.functions.json_text import wrap_in_envelope, to_single_line
from meteolake.operators.ranking import get_latest_records
from meteolake.operators.responses import ACCEPTED, accepted_responses, decode_responses
from meteolake.plans.silver import load_current, store_current
from meteolake.sources.raw import read_json, write_lines
from meteolake.sources.silver import read_silver, write_split

SNAPSHOT_SCHEMA = schemas.concat(
    schemas.struct(place_query=schemas.STRING), schemas.SILVER
)


def land_responses(responses: DataFrame, raw_path: str) -> None:
    """Overwrite ``raw_path`` with the accepted response bodies, one per line and otherwise unchanged."""
    write_lines(
        accepted_responses(responses).select(to_single_line(F.col("body"))), raw_path
    )


def ingest_responses(responses: DataFrame, raw_path: str, silver_path: str) -> int:
    """Run the scheduled load: land the accepted responses, then overwrite silver with them.

    Both stages overwrite their output, so retries create no duplicates. Returns the silver row count.
    """
    land_responses(responses, raw_path)
    return load_current(responses.sparkSession, raw_path, silver_path, multi_line=False)


def take_snapshot(responses: DataFrame, staging_path: str, snapshot_path: str) -> int:
    """Overwrite ``snapshot_path`` with the latest successful fetch for each requested place.

    If a fetch failed, the place's earlier document is used. Returns the number of places.
    """
    fetches = accepted_responses(responses).select(
        "place_query", "fetched_at", "response_id", "body"
    )
    latest_fetches = get_latest_records(
        fetches, ["place_query"], by=["fetched_at", "response_id"]
    )
    write_lines(
        latest_fetches.select(wrap_in_envelope(F.col("body"), "place_query")),
        staging_path,
    )

    envelope_schema = schemas.struct(
        place_query=schemas.STRING, document=schemas.CURRENT_DOCUMENT
    )
    staged = read_json(
        responses.sparkSession, staging_path, envelope_schema, multi_line=False
    )
    return store_current(
        staged.select("place_query", "document.*"), snapshot_path, keep=["place_query"]
    )


def write_responses_by_outcome(responses: DataFrame, table_path: str) -> DataFrame:
    """Write responses partitioned by ``outcome`` and return the table.

    Accepted responses are stored parsed. Rejected ones keep their raw body for later inspection.
    """
    decoded = decode_responses(responses).withColumn(
        "body", F.when(F.col("outcome") != ACCEPTED, F.col("body"))
    )
    write_split(decoded, table_path, "outcome")
    return read_silver(responses.sparkSession, table_path, decoded.schema)
