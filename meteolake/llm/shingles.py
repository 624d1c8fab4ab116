"""Word shingling: represent each text as a set of 64-bit shingle hashes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_128_digest

from meteolake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from meteolake.llm.tasks import map_texts
from meteolake.llm.words import HASH_MULTIPLIER, split_words


def shingle_set(text: Column, shingle_size: int, share: float = 1.0) -> Column:
    """Return a text's shingle set as a struct of ``size``, ``content`` and ``shingles``.

    ``size`` and ``content`` are the cardinality and 128-bit digest of the full set. ``shingles`` is sorted
    ascending and only includes hashes in the lowest ``share`` of the hash space.
    """
    hash_threshold = int(share * 2**64) - 2**63

    def build_shingle_structs(texts: pa.Array) -> pa.Array:
        shingles, offsets = _shingle_sets(texts, shingle_size)
        digests = [
            xxh3_128_digest(shingles[start:stop])
            for start, stop in pairwise(offsets.tolist())
        ]
        is_sampled = (
            shingles < hash_threshold if share < 1 else np.ones(len(shingles), bool)
        )
        return to_struct_array(
            size=np.diff(offsets),
            content=pa.array(digests, pa.binary()),
            shingles=to_list_array(
                shingles[is_sampled], lengths_to_offsets(is_sampled)[offsets]
            ),
        )

    return map_texts(
        build_shingle_structs,
        "size bigint, content binary, shingles array<bigint>",
        text,
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text and the per-text offsets.

    Texts are ASCII-lowercased first. A text with fewer than ``shingle_size`` words yields one shingle, and
    a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.pad(words.hashes(), (0, shingle_size))
    word_counts = words.counts
    hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
    short_hashes = np.zeros(len(texts), np.uint64)
    for length in range(1, shingle_size + 1):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER + word_hashes[
            length - 1 : length - 1 + len(hashes)
        ]
        short_hashes[word_counts == length] = hashes[
            words.bounds[:-1][word_counts == length]
        ]
    is_short = (word_counts > 0) & (word_counts < shingle_size)
    hashes[words.bounds[:-1][is_short]] = short_hashes[is_short]
    sizes = np.maximum(word_counts - shingle_size + 1, is_short)
    shingles = hashes[concat_ranges(words.bounds[:-1], sizes)].view(np.int64)
    offsets = lengths_to_offsets(sizes)

    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
