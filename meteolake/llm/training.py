"""Shared classifier training utilities: bounded sampling of labelled texts and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.arrays import from_binary_array, to_binary_array
from meteolake.llm.frames import stored, sanitize_text
from meteolake.llm.tasks import map_texts
from meteolake.operators.joins import lookup

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return a stratified sample of up to ``max_rows`` documents as ``key``, ``text``, ``label`` and ``label_rows``.

    Classes are sampled equally until they run out of documents, so rare labels are represented. ``label_rows``
    is the class size before sampling, and ``key`` is a hash of the id. Null ids and labels are dropped.
    Rows are deduplicated by id, keeping the minimum label and text.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    id_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label")
    ).dropna()
    id_labels = (
        id_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts_df, "id", "semi")
    )
    id_labels = stored(id_labels.withColumn("key", F.xxhash64("id")), "labels")
    labels_with_counts = lookup(
        id_labels,
        id_labels.groupBy("label").agg(F.count("*").alias("label_rows")),
        ["label"],
    )
    expected_rank = (F.col("key") / 2.0**64 + 0.5) * F.col("label_rows")
    sampled_labels = labels_with_counts.orderBy(expected_rank, "id").limit(max_rows)
    grouped_sample = texts_df.join(F.broadcast(sampled_labels), "id").groupBy(
        "key", "label", "label_rows"
    )
    return stored(grouped_sample.agg(F.min("text").alias("text")), "sample")


def collect_features(
    sample_df: DataFrame, featurize: Callable[[pa.Array], np.ndarray], n_features: int
) -> tuple[pa.Table, np.ndarray]:
    """Collect the sample, sorted by key and without ``text``, and its matrix of ``n_features`` features per row.

    Features are computed on the executors, so the data collected to the driver does not grow with text length.
    """

    def pack_features(texts: pa.Array) -> pa.Array:
        return to_binary_array(
            featurize(texts).astype(np.float16).ravel(),
            n_features * np.arange(len(texts) + 1),
        )

    table = (
        sample_df.withColumn(
            "features", map_texts(pack_features, "binary", F.col("text"))
        )
        .drop("text")
        .toArrow()
    )
    table = table.sort_by("key")
    data, _ = from_binary_array(table["features"].combine_chunks())
    return table.drop_columns("features"), data.view(np.float16).reshape(
        -1, n_features
    ).astype(np.float32)


def sampling_weights(sample: pa.Table) -> np.ndarray:
    """Return sample weights, normalized to a mean of 1, that restore the original label distribution."""
    _, label_idx, sample_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["label_rows"].to_numpy() / sample_counts[label_idx]
    return weights / weights.mean()


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise_lbfgs(
    objective: Objective, x0: np.ndarray, steps: int = 200, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimize ``objective`` with L-BFGS, starting from ``x0``. ``objective`` returns the loss and its gradient."""
    x, (loss, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        else:
            break
        grad_delta = new_gradient - gradient
        if step @ grad_delta > 1e-12:
            history.append((step, grad_delta))
        x = x + step
        improvement = loss - new_loss
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result = result - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result = result * (step @ grad_delta / (grad_delta @ grad_delta))
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result = result + (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result
