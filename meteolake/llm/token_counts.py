"""Per-section token counts that reconcile with the document total.

Encoding sections separately gives wrong counts because tokens can cross section boundaries. Instead, each
document is encoded once, token spans are interval-joined to section spans, and a rule assigns each
boundary-crossing token to one section.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    from_list_array,
    row_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from meteolake.llm.frames import sanitize_text, with_struct_fields
from meteolake.llm.tasks import map_texts
from meteolake.llm.tokenizer import encoder_for, read_tokenizer

# Rules for assigning a token to one of the sections it overlaps: the largest overlap, the first or the last.
# "majority" breaks ties toward the later section, because a token starts with the space before its word.
RULES = ("majority", "first", "last")

# Section starts and ends relative to their text, and the per-text offsets into those arrays.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def count_by_span(
    documents: DataFrame,
    spans: Column | str,
    rule: str = "majority",
    tokenizer: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add the total ``n_tokens`` and a ``section_tokens`` array with one count per span.

    ``spans`` is an array of structs with ``start`` (inclusive) and ``end`` (exclusive) as zero-based code point
    offsets. ``n_crossing`` counts the tokens assigned by ``rule`` and ``n_outside`` those in no section, so
    every token is counted exactly once. Texts are encoded in full, without a shuffle.

    Spans are clipped to the text. Overlapping characters belong to the span that starts first, with ties
    broken by array order. Null or reversed spans and spans missing an endpoint have no tokens. A null array
    has no sections, and a null or empty text has no tokens. Duplicate rows get identical results.
    """

    def extract_endpoints(name: str) -> Column:
        endpoints = F.transform(
            spans,
            lambda span: F.when(span["start"] < span["end"], span[name]).otherwise(0),
        )
        return F.coalesce(endpoints, F.array()).cast("array<bigint>")

    def get_spans(starts: pa.Array, ends: pa.Array) -> Spans:
        return from_list_array(starts)[0], *from_list_array(ends)

    return _count(
        documents,
        sanitize_text(text_column),
        [extract_endpoints("start"), extract_endpoints("end")],
        get_spans,
        rule,
        tokenizer,
    )


def count_by_field(
    documents: DataFrame,
    fields: Column | str,
    separator: str = "",
    rule: str = "majority",
    tokenizer: str | None = None,
) -> DataFrame:
    """Join the ``fields`` array with ``separator`` and count tokens per field, as in ``count_by_span``.

    Null fields are treated as empty. Tokens containing only separators count toward ``n_outside``.
    """

    def get_spans(lengths: pa.Array) -> Spans:
        sizes, offsets = from_list_array(lengths)
        starts = lengths_to_offsets(sizes + len(separator))
        starts = starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        return starts, starts + sizes, offsets

    texts = F.transform(
        F.coalesce(fields, F.array().cast("array<string>")),
        lambda field: sanitize_text(field),
    )
    lengths = F.transform(texts, lambda field: F.length(field))
    return _count(
        documents, F.array_join(texts, separator), [lengths], get_spans, rule, tokenizer
    )


def split_sentences(text: Column | str) -> Column:
    """Split text into lines and sentences, keeping trailing delimiters so the parts concatenate to the original."""
    return F.regexp_extract_all(text, F.lit(r"(?s)(?=.).*?(?:[.!?]\s|\n|\z)"), 0)


def _count(
    documents: DataFrame,
    text: Column,
    span_columns: list[Column],
    get_spans: Callable[..., Spans],
    rule: str,
    tokenizer: str | None,
) -> DataFrame:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}, not {rule!r}")
    definition = read_tokenizer(tokenizer)

    def count_tokens(texts: pa.Array, *span_arrays: pa.Array) -> pa.Array:
        encoder = encoder_for(definition)
        ids, token_offsets = encoder.encode(texts)
        # Character offsets are global across texts. A token with part of a character spans the whole character.
        data, byte_offsets = from_binary_array(texts)
        byte_to_char = lengths_to_offsets((data & 0xC0) != 0x80)
        token_byte_offsets = lengths_to_offsets(encoder.token_bytes[ids])
        text_offsets = byte_to_char[byte_offsets]
        token_starts = byte_to_char[token_byte_offsets[:-1] + 1] - 1
        token_ends = byte_to_char[token_byte_offsets[1:]]

        starts, ends, section_offsets = get_spans(*span_arrays)
        rows = row_indices(np.diff(section_offsets))
        starts, ends = (
            text_offsets[rows] + np.clip(pos, 0, np.diff(text_offsets)[rows])
            for pos in (starts, ends)
        )
        contained, crossing = _join_intervals(
            token_starts, token_ends, starts, ends, rule
        )
        n_tokens = np.diff(token_offsets)
        n_crossing = np.diff(lengths_to_offsets(crossing)[section_offsets])
        return to_struct_array(
            n_tokens=n_tokens,
            section_tokens=to_list_array(contained + crossing, section_offsets),
            n_crossing=n_crossing,
            n_outside=n_tokens
            - n_crossing
            - np.diff(lengths_to_offsets(contained)[section_offsets]),
        )

    schema = "n_tokens bigint, section_tokens array<bigint>, n_crossing bigint, n_outside bigint"
    return with_struct_fields(
        documents, map_texts(count_tokens, schema, text, *span_columns)
    )


def _join_intervals(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the fully contained and the assigned boundary-crossing tokens per section. Tokens must be sorted."""
    order = np.argsort(starts, kind="stable")
    starts = starts.copy()
    starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order])[:-1]
    )
    first = token_ends.searchsorted(starts, "right")
    stop = np.where(starts < ends, token_starts.searchsorted(ends), first)
    first_contained = np.minimum(token_starts.searchsorted(starts), stop)
    stop_contained = np.clip(
        token_ends.searchsorted(ends, "right"), first_contained, stop
    )

    n_leading = first_contained - first
    n_trailing = stop - stop_contained
    section = np.append(row_indices(n_leading), row_indices(n_trailing))
    token = np.append(
        concat_ranges(first, n_leading), concat_ranges(stop_contained, n_trailing)
    )
    overlap = np.minimum(token_ends[token], ends[section]) - np.maximum(
        token_starts[token], starts[section]
    )
    sort_keys = {
        "majority": (-starts[section], -overlap),
        "first": (starts[section],),
        "last": (-starts[section],),
    }
    ranked = np.lexsort((*sort_keys[rule], token))
    best_matches = ranked[np.unique(token[ranked], return_index=True)[1]]
    return stop_contained - first_contained, np.bincount(
        section[best_matches], minlength=len(starts)
    )
