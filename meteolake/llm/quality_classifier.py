"""Document quality classifier: a two-layer network over pooled word vectors, calibrated by temperature scaling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meteolake.llm.arrays import to_struct_array
from meteolake.llm.frames import sanitize_text, with_struct_fields
from meteolake.llm.random_indexing import WordVectors, learn_word_vectors
from meteolake.llm.tasks import map_texts
from meteolake.llm.training import (
    collect_features,
    labelled_sample,
    minimise_lbfgs,
    sampling_weights,
    sigmoid,
)

# Every Nth sampled row of each class is held out from training to calibrate the temperature.
_CALIBRATION_STRIDE = 5
# Low-variance features are mostly noise, so standardisation must not amplify them.
_MIN_SCALE = 0.25


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one tanh hidden layer and one output. Each layer stores its biases last."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        hidden_units: int,
        weight_decay: float,
    ) -> "Network":
        """Fit the network by minimising L2-regularised weighted cross-entropy from a seeded random initialisation."""
        centre = features.mean(axis=0)
        scale = features.std(axis=0) + _MIN_SCALE
        inputs = _with_bias_column((features - centre) / scale)

        def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                params[hidden_units + 1 :].reshape(-1, hidden_units),
                params[: hidden_units + 1],
            )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            hidden_weights, output_weights = unpack_params(params.astype(np.float32))
            activations = np.tanh(inputs @ hidden_weights)
            loss, grad_logits = _cross_entropy(
                activations @ output_weights[:-1] + output_weights[-1],
                targets,
                sample_weights,
            )
            grad_logits = grad_logits.astype(np.float32)
            grad_hidden = inputs.T @ (
                np.outer(grad_logits, output_weights[:-1]) * (1 - activations**2)
            )
            gradient = np.concatenate(
                [grad_logits @ activations, [grad_logits.sum()], grad_hidden.ravel()]
            )
            return (
                loss + weight_decay * (params @ params) / 2,
                gradient + weight_decay * params,
            )

        initial_params = np.random.RandomState(0).normal(
            0, 0.05, (inputs.shape[1] + 1) * hidden_units + 1
        )
        return cls(
            centre,
            scale,
            *unpack_params(minimise_lbfgs(objective, initial_params, tolerance=1e-5)),
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute the logit for each row of features."""
        activations = np.tanh(
            np.einsum(
                "rf,fu->ru",
                _with_bias_column((features - self.centre) / self.scale),
                self.hidden,
            )
        )
        return (_with_bias_column(activations) * self.output).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, a classifier network (None if there was no training data), and its calibration temperature."""

    vectors: WordVectors
    network: Network | None
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being high quality and its predicted label."""
        features = self.vectors.pool(texts)
        logits = self.network.logits(features) if self.network else np.zeros(len(texts))
        score = np.where(features.any(axis=1), sigmoid(logits / self.temperature), 0.0)
        return to_struct_array(score=score, predicted=(score >= 0.5).astype(np.int32))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    sample_rows: int = 20_000,
    hidden_units: int = 16,
    weight_decay: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a binary quality classifier, treating any nonzero value in ``label_column`` as high quality.

    Word vectors are learned from all ``documents``, labelled or not. The network and its temperature are
    fitted on disjoint splits of at most ``sample_rows`` labelled documents. Null ids and labels are
    ignored. If there are no labels, every text that contains words scores 0.5.
    """
    vectors = learn_word_vectors(documents, text_column=text_column)
    binary_labels = labels.withColumn(
        label_column, labels[label_column].cast("boolean").cast("int")
    )
    sample = labelled_sample(
        documents, binary_labels, label_column, sample_rows, id_column, text_column
    )
    rows, features = collect_features(sample, vectors.pool, vectors.width)
    if not len(rows):
        return QualityModel(vectors, None)
    targets = rows["label"].to_numpy()
    sample_weights = sampling_weights(rows)
    is_holdout = (
        np.where(targets, np.cumsum(targets), np.cumsum(1 - targets))
        % _CALIBRATION_STRIDE
        == 0
    )
    network = Network.fit(
        features[~is_holdout],
        targets[~is_holdout],
        sample_weights[~is_holdout],
        hidden_units,
        weight_decay,
    )
    return QualityModel(
        vectors,
        network,
        fit_temperature(
            network.logits(features[is_holdout]),
            targets[is_holdout],
            sample_weights[is_holdout],
        ),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability that a text is high quality) and ``predicted`` (1 if ``score`` >= 0.5, else 0).

    Texts are scored in full, without a shuffle. Null texts and texts without words score 0. Duplicate rows
    get identical results.
    """
    return with_struct_fields(
        documents,
        map_texts(
            model.predict, "score double, predicted int", sanitize_text(text_column)
        ),
    )


def fit_temperature(
    logits: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> float:
    """Fit the temperature (logit divisor) that minimises weighted cross-entropy on held-out rows.

    As in Platt scaling, the targets are smoothed away from 0 and 1. Otherwise a perfectly classified
    calibration set would drive the temperature to zero.
    """
    targets = np.where(
        labels, 1 - 1 / (labels.sum() + 2), 1 / (len(labels) - labels.sum() + 2)
    )

    def objective(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits * np.exp(-log_temperature)
        loss, grad_logits = _cross_entropy(scaled_logits, targets, sample_weights)
        return loss, np.array([-grad_logits @ scaled_logits])

    return float(np.exp(minimise_lbfgs(objective, np.zeros(1))[0]))


def _cross_entropy(
    logits: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    return sample_weights @ (
        np.logaddexp(0, logits) - targets * logits
    ), sample_weights * (sigmoid(logits) - targets)


def _with_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, 1)), constant_values=1)
