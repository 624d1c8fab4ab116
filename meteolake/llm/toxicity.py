"""Toxicity grading with ordinal (cumulative-link) regression on sparse word features.

Each text has one latent score, the weighted sum of its features. The probability that its grade exceeds the
k-th grade is ``sigmoid(score - threshold[k])``: all grades share the weights and differ only in their thresholds.
Terms are word prefixes, so a stem learned from one word form generalizes to others.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.arrays import (
    lengths_to_offsets,
    contains,
    from_binary_array,
    from_list_array,
    row_indices,
    concat_ranges,
    to_list_array,
    to_struct_array,
)
from meteolake.llm.frames import sanitize_text, with_struct_fields
from meteolake.llm.tasks import map_texts
from meteolake.llm.training import (
    labelled_sample,
    minimise_lbfgs,
    sampling_weights,
    sigmoid,
)
from meteolake.llm.words import HASH_MULTIPLIER, Words, normalize_letters, split_words

# Byte lengths of the word prefixes used as terms. Each word includes a trailing space.
_TERM_BYTE_LENGTHS = range(3, 13)
# Deviations within this many standard errors are treated as noise, in both term selection and per-text counts.
_SIGNIFICANCE_THRESHOLD = 3.0


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product for a matrix with ``n_rows`` rows."""
        return np.bincount(self.rows, self.values * weights[self.columns], n_rows)


class Terms(NamedTuple):
    """Sorted term hashes and each term's baseline rate per word of non-toxic text."""

    hashes: np.ndarray
    usual_rates: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per term and ascending thresholds between adjacent ``grades``."""

    grades: np.ndarray
    terms: Terms
    weights: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict each text's expected grade, median grade and probability of exceeding the lowest grade."""
        score = _extract_features(texts, self.terms).times(self.weights, len(texts))
        exceedance_probs = sigmoid(score[:, None] - self.thresholds)
        median_rank = (exceedance_probs >= 0.5).sum(axis=1)
        return to_struct_array(
            severity=self.grades[0]
            + (exceedance_probs * np.diff(self.grades)).sum(axis=1),
            grade=self.grades[median_rank],
            toxic_probability=exceedance_probs.max(axis=1, initial=0.0),
            toxic=median_rank > 0,
        )


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    sample_rows: int = 20_000,
    max_terms: int = 4096,
    l1_penalty: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a model to the integer grades in ``label_column``, where the lowest grade means non-toxic.

    Training uses a stratified sample of at most ``sample_rows`` documents, balanced across grades and
    reweighted to the original distribution. Up to ``max_terms`` terms most associated with toxicity are
    selected, and ``l1_penalty`` shrinks uninformative weights to zero. Null ids and labels are ignored.
    With a single grade the model always predicts it; with no grades it predicts 0.
    """
    integer_labels = labels.withColumn(label_column, labels[label_column].cast("long"))
    sample_df = labelled_sample(
        documents, integer_labels, label_column, sample_rows, id_column, text_column
    )
    terms = _select_discriminative_terms(sample_df, max_terms)

    def featurize(texts: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, terms)
        offsets = lengths_to_offsets(np.bincount(matrix.rows, minlength=len(texts)))
        columns = matrix.columns.astype(np.int32)
        values = matrix.values.astype(np.float32)
        return to_struct_array(
            columns=to_list_array(columns, offsets),
            values=to_list_array(values, offsets),
        )

    features_df = with_struct_fields(
        sample_df,
        map_texts(featurize, "columns array<int>, values array<float>", F.col("text")),
    )
    table = features_df.drop("text").toArrow().sort_by("key")
    if not len(table):
        return SeverityModel(np.zeros(1, np.int64), terms, np.zeros(0), np.zeros(0))
    (columns, offsets), (values, _) = (
        from_list_array(table[name].combine_chunks()) for name in ("columns", "values")
    )
    grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
    features = SparseMatrix(row_indices(np.diff(offsets)), columns, values)
    weights, thresholds = _fit_ordinal_regression(
        features, len(terms.hashes), ranks, sampling_weights(table), l1_penalty
    )
    return SeverityModel(grades, terms, weights, thresholds)


def grade_toxicity(
    documents: DataFrame, model: SeverityModel, text_column: str = "text"
) -> DataFrame:
    """Add the expected ``severity``, the median ``grade``, ``toxic_probability`` and a ``toxic`` flag.

    A text is toxic if its probability of exceeding the lowest grade is at least 0.5. Texts are scored in full,
    without a shuffle. Null and empty texts score the same as texts with none of the model's terms. Duplicate
    rows get identical results.
    """
    schema = "severity double, grade bigint, toxic_probability double, toxic boolean"
    return with_struct_fields(
        documents, map_texts(model.predict, schema, sanitize_text(text_column))
    )


def _select_discriminative_terms(sample_df: DataFrame, max_terms: int) -> Terms:
    """Select the terms most significantly associated with toxic texts, by z-score against the overall toxic rate."""

    def count_terms(texts: pa.Array) -> pa.Array:
        rows, terms, counts = _term_counts(split_words(normalize_letters(texts)))
        return to_list_array(
            to_struct_array(term=terms, count=counts),
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
        )

    min_grade, sample_size = sample_df.agg(F.min("label"), F.count("*")).first()
    is_toxic = F.col("label") > F.lit(min_grade)
    word_count = map_texts(
        lambda texts: pa.array(split_words(normalize_letters(texts)).counts),
        "bigint",
        F.col("text"),
    )
    n_toxic_docs, n_nontoxic_words = sample_df.agg(
        F.count_if(is_toxic), F.sum(F.when(~is_toxic, word_count))
    ).first()
    if not n_toxic_docs:
        return Terms(np.zeros(0, np.int64), np.zeros(0))
    toxic_rate = n_toxic_docs / sample_size
    n_docs = F.count("*")
    exploded_terms = F.inline(
        map_texts(
            count_terms, "array<struct<term bigint, count bigint>>", F.col("text")
        )
    )
    term_stats = (
        sample_df.select("label", exploded_terms)
        .groupBy("term")
        .agg(
            (
                (F.count_if(is_toxic) - toxic_rate * n_docs)
                / F.sqrt(toxic_rate * (1 - toxic_rate) * n_docs)
            ).alias("evidence"),
            (
                F.sum(F.when(is_toxic, 0).otherwise(F.col("count")))
                / max(n_nontoxic_words, 1)
            ).alias("usual_rate"),
        )
    )
    top_terms = (
        term_stats.filter(F.col("evidence") >= _SIGNIFICANCE_THRESHOLD)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    top_terms = top_terms.toArrow().sort_by("term")
    return Terms(top_terms["term"].to_numpy(), top_terms["usual_rate"].to_numpy())


def _term_counts(words: Words, allowed_terms: np.ndarray | None = None) -> SparseMatrix:
    """Build a document-term count matrix with term hashes as columns, optionally limited to ``allowed_terms``."""
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(words.vocabulary, " ", "")
    )
    sizes = np.diff(offsets)
    hashes = np.zeros((_TERM_BYTE_LENGTHS.stop, len(words.vocabulary)), np.uint64)
    for length in range(1, _TERM_BYTE_LENGTHS.stop):
        hashes[length] = (
            hashes[length - 1] + data.take(offsets[:-1] + length - 1, mode="clip")
        ) * HASH_MULTIPLIER
    word_idx, length = np.nonzero(sizes[:, None] >= _TERM_BYTE_LENGTHS)
    terms = hashes[length + _TERM_BYTE_LENGTHS.start, word_idx].view(np.int64)
    if allowed_terms is not None:
        is_allowed = contains(allowed_terms, terms)
        word_idx = word_idx[is_allowed]
        terms = terms[is_allowed]
    unique_hashes, terms = np.unique(terms, return_inverse=True)

    terms_per_word = np.bincount(word_idx, minlength=len(sizes))
    occurrences = terms[
        concat_ranges(
            lengths_to_offsets(terms_per_word)[words.codes], terms_per_word[words.codes]
        )
    ]
    packed_keys, counts = np.unique(
        np.repeat(row_indices(words.counts), terms_per_word[words.codes]) << 32
        | occurrences,
        return_counts=True,
    )
    return SparseMatrix(
        packed_keys >> 32, unique_hashes[packed_keys & 0xFFFFFFFF], counts
    )


def _extract_features(texts: pa.Array, terms: Terms) -> SparseMatrix:
    """Return log-scaled term counts in excess of what is plausible for a non-toxic text of the same length.

    Unlike a rate, this is not diluted when a toxic passage is part of a long text.
    """
    words = split_words(normalize_letters(texts))
    rows, term_hashes, counts = _term_counts(words, terms.hashes)
    term_idx = terms.hashes.searchsorted(term_hashes)
    expected = terms.usual_rates[term_idx] * words.counts[rows]
    excess = counts - expected - _SIGNIFICANCE_THRESHOLD * np.sqrt(expected)
    return SparseMatrix(
        rows[excess > 0], term_idx[excess > 0], np.log1p(excess[excess > 0])
    )


def _fit_ordinal_regression(
    features: SparseMatrix,
    n_terms: int,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    l1_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood.

    Weights and threshold gaps are parameterized as squares. This keeps the thresholds ordered and the weights
    non-negative, so no term can offset another. The L2 penalty on the roots acts as a lasso on the weights.
    """
    transposed = SparseMatrix(features.columns, features.rows, features.values)

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_terms] ** 2, np.cumsum(
            np.append(params[n_terms : n_terms + 1], params[n_terms + 1 :] ** 2)
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        score = features.times(weights, len(ranks))
        lower = cutpoints[ranks] - score
        upper = cutpoints[ranks + 1] - score
        # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability far from the thresholds.
        gap = np.maximum(-np.expm1(lower - upper), 1e-12)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)
        grad_lower = sample_weights * (sigmoid(lower) + 1 / gap - 1)
        grad_upper = -sample_weights * (sigmoid(-upper) + 1 / gap - 1)
        grad_weights = l1_penalty - transposed.times(grad_lower + grad_upper, n_terms)
        grad_thresholds = (
            np.bincount(ranks, grad_lower)[1:] + np.bincount(ranks, grad_upper)[:-1]
        )
        chain_factors = 2 * params
        chain_factors[n_terms : n_terms + 1] = 1
        gradient = chain_factors * np.append(
            grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]
        )
        return sample_weights @ loss + l1_penalty * weights.sum(), gradient

    initial_params = np.append(np.full(n_terms, 0.1), np.ones(ranks.max()))
    return unpack(minimise_lbfgs(objective, initial_params, steps=300, tolerance=1e-6))
