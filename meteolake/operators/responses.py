"""Validation of HTTP responses and parsing of their JSON bodies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteolake import schemas
from meteolake.functions.json_text import (
    STRICT_JSON_OPTIONS,
    exceeds_parser_limits,
    is_blank,
    is_json_object,
)

NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
EMPTY_BODY = "empty_body"
TOO_COMPLEX = "too_complex"
BAD_JSON = "bad_json"
ACCEPTED = "accepted"


def outcome() -> Column:
    """Classify a response by ``status`` and ``body``: a rejection reason, or ``accepted`` for any single JSON object."""
    status, body = F.col("status"), F.col("body")
    return (
        F.when(status.isNull(), NO_RESPONSE)
        .when(status.between(400, 599), HTTP_ERROR)
        .when(is_json_object(body), ACCEPTED)
        .when(is_blank(body), EMPTY_BODY)
        .when(exceeds_parser_limits(body), TOO_COMPLEX)
        .otherwise(BAD_JSON)
    )


def accepted_responses(responses: DataFrame) -> DataFrame:
    """Return the accepted responses with their bodies unparsed."""
    return responses.filter(outcome() == ACCEPTED)


def decode_responses(
    responses: DataFrame, schema: StructType = schemas.CURRENT_DOCUMENT
) -> DataFrame:
    """Add ``outcome`` and the parsed ``schema`` fields to every response. The fields are null for rejected rows."""
    document = F.from_json(
        F.when(F.col("outcome") == ACCEPTED, F.col("body")), schema, STRICT_JSON_OPTIONS
    )
    decoded = responses.withColumn("outcome", outcome()).withColumn(
        "document", document
    )
    return decoded.select(*responses.columns, "outcome", "document.*")


def parse_responses(
    responses: DataFrame, schema: StructType = schemas.CURRENT_DOCUMENT
) -> tuple[DataFrame, DataFrame]:
    """Split responses into accepted rows with parsed bodies and rejected rows with their ``outcome``."""
    accepted = accepted_responses(responses).withColumn(
        "document", F.from_json("body", schema, STRICT_JSON_OPTIONS)
    )
    rejected = responses.withColumn("outcome", outcome()).filter(
        F.col("outcome") != ACCEPTED
    )
    return accepted.select(*responses.columns, "document.*").drop("body"), rejected
