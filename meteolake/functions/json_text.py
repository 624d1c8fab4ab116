"""Strict JSON validation and parsing in the JVM.

Spark's JSON parser stops after the first value and tries to recover from some syntax errors, so it
accepts ``{"a": 1} <html>`` as a document. These checks wrap the text in an array, append a sentinel
and parse the result without decoding the document's fields. The sentinel is parsed as the second
element only if the text is exactly one well-formed value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ALLOW_DUPLICATE_KEYS_CONF = ("spark.sql.variant.allowDuplicateKeys", "true")

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SENTINEL_KEY = "_end_of_checked_text"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":true}}'
_SENTINEL_TYPE = f"struct<{_SENTINEL_KEY}:boolean>"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Prefix for numbers temporarily encoded as strings. The value is random to avoid collisions with real data.
_NUMBER_TAG = "n7c41e9b05d3a4f68"

# Spark's parser limits: nesting depth (minus the two wrapper levels added here) and lengths in characters.
_MAX_NESTING_DEPTH = 998
_MAX_NUMBER_LENGTH = 1000
_MAX_NAME_LENGTH = 50_000
_MAX_STRING_LENGTH = 20_000_000


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only JSON whitespace."""
    return text.isNull() | text.rlike(rf"^{_WHITESPACE_PATTERN}\z")


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON object. Never null."""
    parsed = _parse_with_sentinel(text, _SENTINEL_OBJECT, _SENTINEL_TYPE)
    return F.when(
        text.rlike(rf"^{_WHITESPACE_PATTERN}\{{"),
        F.get(parsed, 1)[_SENTINEL_KEY].isNotNull(),
    ).otherwise(False)


def is_json_object_array(text: Column) -> Column:
    """Return whether the text is exactly one well-formed JSON array containing only objects. Never null."""

    def is_valid_array(values: Column) -> Column:
        has_sentinel = F.get(F.get(values, 1), 0)[_SENTINEL_KEY].isNotNull()
        return has_sentinel & F.forall(
            F.get(values, 0), lambda element: element.isNotNull()
        )

    parsed = _parse_with_sentinel(
        text, f"[{_SENTINEL_OBJECT}]", f"array<{_SENTINEL_TYPE}>"
    )
    # Wrapping the result in a one-element array binds it to a lambda variable, so the text is parsed only once.
    return F.when(
        text.rlike(rf"^{_WHITESPACE_PATTERN}\["),
        F.exists(F.array(parsed), is_valid_array),
    ).otherwise(False)


def parse_json_documents(text: Column, document_type: DataType) -> Column:
    """Parse text containing one JSON object or an array of objects into an array of documents.

    Returns an empty array for blank text and null for malformed text. Missing fields and type mismatches
    become null without affecting other fields. With a string type, documents are returned as compact JSON.
    """
    return F.from_json(_as_array(text), ArrayType(document_type), STRICT_JSON_OPTIONS)


def extract_document_texts(text: Column) -> Column:
    """Extract documents like ``parse_json_documents``, as compact JSON with numeric literals preserved exactly.

    Spark would serialise each number as the nearest double, so numbers are quoted as strings during parsing.
    """
    next_number_pattern = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)([\d-][\d.eE+-]*+)'
    quoted = F.regexp_replace(
        _as_array(text), next_number_pattern, f'$1"{_NUMBER_TAG}$2"'
    )
    documents = F.from_json(quoted, "array<string>", STRICT_JSON_OPTIONS)
    return F.transform(
        documents,
        lambda document: F.regexp_replace(document, f'"{_NUMBER_TAG}([^"]*)"', "$1"),
    )


def parse_json_objects(text: Column) -> Column:
    """Parse a JSON object, or the objects in a JSON array, into an array of variants. Returns null if malformed.

    Fails on well-formed documents that cannot be stored as a variant: those totalling over 128 MB, or
    objects with duplicate keys when ``ALLOW_DUPLICATE_KEYS_CONF`` is not set on the session.
    """

    def extract_objects(wrapped: Column) -> Column:
        value = F.try_variant_get(wrapped, "$[0]", "variant")
        values = F.coalesce(
            F.try_variant_get(wrapped, "$[0]", "array<variant>"), F.array(value)
        )
        has_sentinel = F.try_variant_get(wrapped, f"$[1].{_SENTINEL_KEY}", "boolean")
        return F.when(
            has_sentinel,
            F.filter(
                values,
                lambda item: F.try_variant_get(item, "$", _SENTINEL_TYPE).isNotNull(),
            ),
        )

    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f",{_SENTINEL_OBJECT}]"))
    )
    variant_error = F.raise_error(
        F.concat(
            F.lit("No variant can hold the JSON that starts with "),
            F.left(text, F.lit(200)),
        )
    )
    is_well_formed = is_json_object(text) | is_json_object_array(text)
    return F.coalesce(
        F.transform(F.array(parsed), extract_objects)[0],
        F.when(is_well_formed, variant_error),
    )


def exceeds_parser_limits(text: Column) -> Column:
    """Return whether text rejected by the parser has balanced brackets but exceeds a depth or token length limit."""

    def update_depth(acc: Column, bracket: Column) -> Column:
        """Update the [current depth, maximum depth] accumulator for one bracket."""
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(depth, acc[1]))

    without_strings = F.regexp_replace(text, _STRING_PATTERN, "")
    has_long_string = text.rlike(
        rf'"[^"]{{{_MAX_NAME_LENGTH},}}+"{_WHITESPACE_PATTERN}:|"[^"]{{{_MAX_STRING_LENGTH}}}'
    )
    has_long_token = has_long_string | without_strings.rlike(
        rf"[\d.]{{{_MAX_NUMBER_LENGTH}}}"
    )
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
    return F.aggregate(
        brackets,
        F.lit([0, 0]),
        update_depth,
        lambda acc: (acc[0] == 0) & ((acc[1] > _MAX_NESTING_DEPTH) | has_long_token),
    )


def to_single_line(document: Column) -> Column:
    """Remove line breaks from well-formed JSON. They can only occur as whitespace, so values are unchanged."""
    return F.replace(
        F.replace(document, F.lit("\n"), F.lit("")), F.lit("\r"), F.lit("")
    )


def wrap_in_envelope(document: Column, *metadata_cols: str) -> Column:
    """Build a JSON line with ``metadata_cols`` and a ``document`` field, embedded without re-serialising."""
    metadata_json = F.to_json(F.struct(*metadata_cols), {"ignoreNullFields": "false"})
    return F.concat(
        F.left(metadata_json, F.length(metadata_json) - 1),
        F.lit(',"document":'),
        to_single_line(document),
        F.lit("}"),
    )


def _as_array(text: Column) -> Column:
    return (
        F.when(is_json_object(text), F.concat(F.lit("["), text, F.lit("]")))
        .when(is_json_object_array(text), text)
        .when(is_blank(text), F.lit("[]"))
    )


def _parse_with_sentinel(text: Column, sentinel: str, sentinel_type: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel}]")),
        f"array<{sentinel_type}>",
        STRICT_JSON_OPTIONS,
    )
