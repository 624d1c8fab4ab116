"""Pack documents into training sequences using best-fit decreasing bin packing.

Based on Ding et al., "Fewer truncations improve language modeling" (ICML 2024). Only documents longer than
a sequence are split. Documents are hash-partitioned into pools that are packed independently. With thousands
of documents per pool, the extra padding compared to packing the whole corpus at once is negligible.
"""

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    to_binary_array,
    to_list_array,
)
from meteolake.llm.frames import sanitize_text
from meteolake.llm.tasks import Batches, map_batches, slice_text_batches
from meteolake.llm.tokenizer import TOKEN_ID_DTYPE, Encoder, encoder_for, read_tokenizer

# Target bytes of text per task, up to _MAX_TASKS tasks. Larger tasks pack several pools sequentially.
TASK_BYTES = 16 * 2**20
_MAX_TASKS = 2**16
_POOL_TOKENS = 2**23
_POOL_DOCUMENTS = 2**18
_TOKENS_PER_BATCH = 2**20


class OpenWindows:
    """Partially filled windows, indexed by free space in a segment tree.

    Each node stores the maximum free space of any window in its subtree, so finding the best fit takes one descent.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, window: int, free_space: int) -> None:
        """Register a window with ``free_space`` remaining."""
        self._with_room[free_space].append(window)
        self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit window for ``size`` and return it with its free space, or None if no window fits."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        free_space = node - self._leaves
        window = self._with_room[free_space].pop()
        if not self._with_room[free_space]:
            self._set(free_space, 0)
        return window, free_space

    def _set(self, leaf: int, value: int) -> None:
        node = self._leaves + leaf
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item a window and an offset. Sizes must be from 1 to ``capacity``; ties keep their input order."""
    windows, offsets = np.zeros((2, len(sizes)), np.int64)
    open_windows = OpenWindows(capacity)
    num_windows = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        window, free_space = open_windows.take_tightest(size) or (num_windows, capacity)
        windows[item], offsets[item], num_windows = (
            window,
            capacity - free_space,
            max(num_windows, window + 1),
        )
        if free_space > size:
            open_windows.add(window, free_space - size)
    return windows, offsets


def pack_documents(
    documents: DataFrame,
    window: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    tokenizer: str | None = None,
    task_bytes: int = TASK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and pack them into sequences of at most ``window`` tokens.

    Returns one row per sequence. ``token_ids`` holds the sequence as little-endian unsigned 32-bit integers,
    padded to ``window`` with ``pad_id`` unless its length is already a power of two. The parallel arrays
    ``doc_ids``, ``starts``, ``lengths``, ``doc_tokens`` and ``offsets`` give each piece's document id, start
    within the document, length, document length and offset within the sequence. ``sequence_id`` is unique
    but not consecutive.

    A null or empty text is encoded as just ``end_id``. A document longer than ``window`` is split into full
    windows and one remainder. Each row is a separate document, even if its id is null or duplicated. Other
    columns are ignored, empty input returns no rows, and the sequences do not depend on input order.
    """
    if window < 1:
        raise ValueError("window must be positive")
    tokenizer_definition = read_tokenizer(tokenizer)

    def pack_partition(batches: Batches) -> Batches:
        for doc_ids, token_ids, doc_tokens in _iter_encoded_pools(
            batches, encoder_for(tokenizer_definition), end_id
        ):
            yield from _pack_sequences(doc_ids, token_ids, doc_tokens, window, pad_id)

    texts = documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text") + 8)).first()
    num_partitions = min(ceil((total_bytes or 1) / task_bytes), _MAX_TASKS)
    partitioned_texts = texts.repartition(
        num_partitions, "id", "text"
    ).sortWithinPartitions(F.xxhash64("id"), "id", "text")
    array_fields = ", ".join(
        f"{name} array<bigint>"
        for name in ("doc_ids", "starts", "lengths", "doc_tokens", "offsets")
    )
    sequences = map_batches(
        partitioned_texts, pack_partition, f"{array_fields}, token_ids binary"
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per document piece, with that piece's ``token_ids``."""
    column_names = ("doc_id", "start", "length", "doc_tokens", "offset")
    piece = F.inline(
        F.arrays_zip("doc_ids", "starts", "lengths", "doc_tokens", "offsets")
    ).alias(*column_names)
    token_ids = F.substr(
        "token_ids",
        TOKEN_ID_DTYPE.itemsize * F.col("offset") + 1,
        TOKEN_ID_DTYPE.itemsize * F.col("length"),
    )
    return sequences.select("sequence_id", piece, "token_ids").withColumn(
        "token_ids", token_ids
    )


def _iter_encoded_pools(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield size-bounded pools of encoded documents as (document ids, concatenated token ids, token counts)."""
    slices = slice_text_batches(batches)
    while True:
        doc_ids, tokens, lengths = [], [], []
        for batch in slices:
            token_ids, bounds = encoder.encode(batch["text"], end_id)
            # Copy the ids, since a slice would keep its whole batch in memory.
            doc_ids.append(pa.concat_arrays([batch["id"]]))
            tokens.append(token_ids)
            lengths.append(np.diff(bounds))
            if (
                sum(map(len, tokens)) >= _POOL_TOKENS
                or sum(map(len, lengths)) >= _POOL_DOCUMENTS
            ):
                break
        if not doc_ids:
            return
        yield pa.concat_arrays(doc_ids), np.concatenate(tokens), np.concatenate(lengths)


def _pack_sequences(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    window: int,
    pad_id: int,
) -> Batches:
    piece_counts = -(-doc_tokens // window)
    doc_indices = row_indices(piece_counts)
    starts = window * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(window, doc_tokens[doc_indices] - starts)
    sequence_indices, offsets = best_fit_decreasing(lengths, window)
    src_offsets = lengths_to_offsets(doc_tokens)[doc_indices] + starts

    order = np.lexsort((offsets, sequence_indices))
    sequence_bounds = lengths_to_offsets(np.bincount(sequence_indices))
    unpadded_lengths = np.bincount(sequence_indices, lengths).astype(np.int64)
    padded_lengths = np.where(
        unpadded_lengths & (unpadded_lengths - 1), window, unpadded_lengths
    )
    batch_size = max(1, _TOKENS_PER_BATCH // window)
    for batch_start in range(0, len(padded_lengths), batch_size):
        token_bounds, piece_bounds = (
            lengths_to_offsets(padded_lengths[batch_start : batch_start + batch_size]),
            sequence_bounds[batch_start : batch_start + batch_size + 1],
        )
        pieces = order[piece_bounds[0] : piece_bounds[-1]]
        packed_tokens = np.full(token_bounds[-1], pad_id, TOKEN_ID_DTYPE)
        dst_offsets = (
            token_bounds[sequence_indices[pieces] - batch_start] + offsets[pieces]
        )
        for dst, src, size in zip(
            dst_offsets.tolist(), src_offsets[pieces].tolist(), lengths[pieces].tolist()
        ):
            packed_tokens[dst : dst + size] = token_ids[src : src + size]
        columns = {
            "doc_ids": doc_ids.take(doc_indices[pieces]),
            "starts": starts[pieces],
            "lengths": lengths[pieces],
            "doc_tokens": doc_tokens[doc_indices[pieces]],
            "offsets": offsets[pieces],
        }
        list_columns = {
            name: to_list_array(values, piece_bounds - piece_bounds[0])
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {**list_columns, "token_ids": to_binary_array(packed_tokens, token_bounds)}
        )
