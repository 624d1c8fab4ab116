"""Split batches of texts into dictionary-encoded words, so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from meteolake.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array

# An odd multiplier that distributes hashes well: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    encoded = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each non-letter ASCII character with a space."""
    data, offsets = from_binary_array(pc.utf8_lower(texts))
    return to_binary_array(_LETTERS_ONLY[data], offsets).view(pa.string())
