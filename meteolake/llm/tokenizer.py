"""Cached byte-level BPE encoding with the ``tokenizers`` library, so only unseen words are tokenized.

Byte-level BPE never merges across word boundaries. Texts are split into pieces at those boundaries, and each
distinct piece is encoded once and cached on the worker. The token ids exactly match those of the unsplit text.
"""

import json
import os
from functools import lru_cache
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from meteolake.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    to_binary_array,
)

DEFAULT_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 600_000


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a JSON tokenizer definition, defaulting to ``DEFAULT_FILE`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file, because the definition is serialized with the tasks.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not is_byte_level
        or alters_text
        or not all(token["special"] for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer.")
    return definition


class Encoder:
    """A tokenizer that caches encoded pieces. Special-token strings in the input are encoded as ordinary text."""

    def __init__(self, definition: str):
        # Spark already runs a worker on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, appending ``end_id`` to each text if set."""
        data, text_offsets = from_binary_array(texts)
        split_offsets = _safe_split_offsets(data, text_offsets)
        pieces = (
            to_binary_array(data, split_offsets).view(pa.string()).dictionary_encode()
        )
        piece_tokens, piece_offsets = self._look_up(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        codes = pieces.indices.to_numpy()
        lengths = np.diff(piece_offsets)[codes]
        ids = piece_tokens[concat_ranges(piece_offsets[codes], lengths)]
        offsets = lengths_to_offsets(lengths)[split_offsets.searchsorted(text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > _REMEMBERED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            self._known = dict(islice(self._known.items(), _REMEMBERED_PIECES * 2 // 3))
        encoded = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_each([pieces[i] for i in cache_misses])
        ):
            encoded[i] = self._known[pieces[i]] = ids
        data, offsets = from_binary_array(pa.array(encoded, pa.large_binary()))
        return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize

    def _encode_each(self, pieces: list[str]) -> list[bytes]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [pieces], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        _, piece_offsets = from_binary_array(pa.array(pieces, pa.string()))
        offsets = (
            lengths_to_offsets(self.token_bytes[ids]).searchsorted(piece_offsets)
            * TOKEN_ID_DTYPE.itemsize
        )
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise(offsets.tolist())]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so its cache is reused across tasks."""
    return Encoder(definition)


def _safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that no token can span.

    These are text boundaries, starts of whitespace runs, and periods or commas that follow a lowercase letter.
    """
    padded = np.pad(data, (3, 1))
    current, prev1, prev2, prev3 = (
        padded[3 - lag : len(padded) - lag] for lag in range(4)
    )
    # In UTF-8, all non-ASCII whitespace starts with C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= 32) | (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    )
    is_boundary = ((current == ord(" ")) | (current == ord("\n"))) & ~may_follow_space
    is_boundary |= (
        ((current == ord(".")) | (current == ord(",")))
        & (prev1 >= ord("a"))
        & (prev1 <= ord("z"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
