"""Learn word vectors by random indexing and pool them into one feature vector per text.

Each word has a fixed, sparse random index vector with entries of 1 and -1. Its context vector is the sum of
its neighbours' index vectors across the corpus, so words in similar contexts get similar vectors. Based on
Kanerva, Kristoferson and Holst, "Random indexing of text samples for latent semantic analysis" (2000).

Words are hashed into a fixed-size table, so every word has a vector and memory is independent of vocabulary size.
"""

import string
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.arrays import (
    from_binary_array,
    from_list_array,
    row_indices,
    to_list_array,
)
from meteolake.llm.frames import sanitize_text
from meteolake.llm.tasks import Batches, map_batches, slice_text_batches
from meteolake.llm.words import Words, split_words

# Nonzero entries of an index vector.
_SIGNS = (1, -1, 1, -1)
_ROWS_PER_BLOCK = 32
_WORDS_PER_BATCH = 2**16

# A word's shape is a bitmask of the character classes it contains. Other ASCII characters form one extra class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "|/<>",
)
_NUM_WORD_SHAPES = 2 ** (len(_CHARACTER_CLASSES) + 1)


@dataclass(frozen=True)
class WordVectors:
    """Embedding tables with one vector per vocabulary hash bucket and one index vector per word shape."""

    spellings: np.ndarray
    shapes: np.ndarray

    @property
    def width(self) -> int:
        """The dimensionality of a pooled feature vector."""
        return self.spellings.shape[1] + self.shapes.shape[1] + 3

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool each text's word vectors and shape vectors, and append three scalar features.

        These are the norm of the mean word vector (high for repetitive text), the mean similarity of
        adjacent words, and the log word count. A text without words returns a zero vector.
        """
        words = split_words(texts)
        vocab_indices = _vocabulary_indices(words, len(self.spellings))
        word_counts = words.counts[:, None]
        vector_sums = np.zeros((len(texts), self.spellings.shape[1]))
        similarity_sums = np.zeros((len(texts), 1))
        for text_index, (text_start, text_end) in enumerate(
            zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
        ):
            for batch_start in range(text_start, text_end, _WORDS_PER_BATCH):
                vectors = self.spellings.take(
                    vocab_indices[
                        batch_start : min(batch_start + _WORDS_PER_BATCH + 1, text_end)
                    ],
                    axis=0,
                )
                vector_sums[text_index] += vectors[:_WORDS_PER_BATCH].sum(axis=0)
                similarity_sums[text_index] += np.einsum(
                    "wd,wd->", vectors[1:], vectors[:-1]
                )
        shape_counts = np.bincount(
            row_indices(words.counts) * _NUM_WORD_SHAPES + _word_shapes(words),
            minlength=len(texts) * _NUM_WORD_SHAPES,
        )
        shape_means = (
            shape_counts.reshape(-1, _NUM_WORD_SHAPES)
            @ self.shapes
            / np.maximum(word_counts, 1)
        )
        # Short texts give noisy estimates, so shrink their means towards zero.
        word_means = vector_sums / (word_counts + 32)
        norms = np.linalg.norm(word_means, axis=1, keepdims=True)
        return np.hstack(
            [
                word_means,
                shape_means,
                norms,
                similarity_sums / (word_counts + 4),
                np.log1p(word_counts),
            ]
        )


def learn_word_vectors(
    documents: DataFrame,
    bits: int = 15,
    dimensions: int = 64,
    window: int = 2,
    text_column: str = "text",
) -> WordVectors:
    """Learn word vectors for ``2 ** bits`` hash buckets, using a context of ``window`` words on each side.

    A word's vector is the sum of its index and context vectors, both normalised to unit length. Context sums
    are aggregated per partition, then merged by block on the cluster. The sums are integers, so
    the result does not depend on partitioning.
    """
    vocab_size = 2**bits
    block_size = min(_ROWS_PER_BLOCK, 2**bits) * dimensions
    schema = "block bigint, sums array<bigint>"

    def accumulate_contexts(batches: Batches) -> Batches:
        positions_by_sign = _nonzero_positions(vocab_size, dimensions)
        sums = np.zeros(vocab_size * dimensions, np.int64)
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            vocab_indices = _vocabulary_indices(words, vocab_size)
            text_indices = row_indices(words.counts)
            for distance in range(1, window + 1):
                in_same_text = text_indices[distance:] == text_indices[:-distance]
                left = vocab_indices[:-distance][in_same_text]
                right = vocab_indices[distance:][in_same_text]
                row_offsets = dimensions * np.append(left, right)
                neighbours = np.append(right, left)
                for positions, sign in zip(positions_by_sign, _SIGNS):
                    np.add.at(sums, row_offsets + positions[neighbours], sign)
        blocks = sums.reshape(-1, block_size)
        nonzero_blocks = np.flatnonzero(blocks.any(axis=1))
        yield pa.record_batch(
            {
                "block": nonzero_blocks,
                "sums": to_list_array(
                    blocks[nonzero_blocks].ravel(),
                    block_size * np.arange(len(nonzero_blocks) + 1),
                ),
            }
        )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = defaultdict(int)
        for batch in batches:
            for block_id, sums in zip(
                batch["block"].to_pylist(),
                from_list_array(batch["sums"])[0].reshape(-1, block_size),
            ):
                totals[block_id] += sums
        if totals:
            yield pa.record_batch(
                {"block": list(totals), "sums": list(totals.values())}
            )

    partial_sums = map_batches(
        documents.select(sanitize_text(text_column).alias("text")),
        accumulate_contexts,
        schema,
    )
    totals = map_batches(
        partial_sums.repartition("block"), merge_partial_sums, schema
    ).toArrow()
    contexts = np.zeros((vocab_size * dimensions // block_size, block_size))
    contexts[totals["block"].to_numpy()] = from_list_array(
        totals["sums"].combine_chunks()
    )[0].reshape(-1, block_size)
    embeddings = _clip_to_unit_norm(
        _index_vectors(vocab_size, dimensions)
    ) + _clip_to_unit_norm(contexts.reshape(vocab_size, dimensions))
    return WordVectors(
        (embeddings - embeddings.mean(axis=0)).astype(np.float32),
        _index_vectors(_NUM_WORD_SHAPES, dimensions),
    )


def _vocabulary_indices(words: Words, vocab_size: int) -> np.ndarray:
    return (words.hashes() & np.uint64(vocab_size - 1)).view(np.int64)


def _word_shapes(words: Words) -> np.ndarray:
    # Non-ASCII bytes mostly encode letters, and do not contribute to the shape.
    class_masks = np.where(np.arange(256) < 128, _NUM_WORD_SHAPES // 2, 0).astype(
        np.uint8
    )
    for class_index, characters in enumerate(_CHARACTER_CLASSES):
        class_masks[list(characters.encode())] = 1 << class_index
    data, bounds = from_binary_array(words.vocabulary)
    return np.bitwise_or.reduceat(class_masks[data], bounds[:-1])[words.codes]


def _nonzero_positions(num_vectors: int, dimensions: int) -> np.ndarray:
    """Return the position of each ``_SIGNS`` entry in every index vector, with one row per entry."""
    return np.random.RandomState(num_vectors).randint(
        dimensions, size=(len(_SIGNS), num_vectors)
    )


def _index_vectors(num_vectors: int, dimensions: int) -> np.ndarray:
    vectors = np.zeros((num_vectors, dimensions))
    for positions, sign in zip(_nonzero_positions(num_vectors, dimensions), _SIGNS):
        vectors[np.arange(num_vectors), positions] += sign
    return vectors


def _clip_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
