"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams. Each SVM
within a family is trained on just two related languages, so its weights focus on the features that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meteolake.llm.arrays import from_binary_array, row_indices, to_struct_array
from meteolake.llm.frames import sanitize_text, with_struct_fields
from meteolake.llm.tasks import map_texts
from meteolake.llm.training import (
    collect_features,
    labelled_sample,
    minimise_lbfgs,
    sigmoid,
)
from meteolake.llm.words import normalize_letters

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_MAX_NGRAM_LENGTH = 3
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Tournament:
    """One-vs-one classifier with a linear SVM per pair of ``classes``. A positive margin votes for the first class."""

    classes: np.ndarray
    machines: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray, cost: float) -> "Tournament":
        """Train each SVM on the samples of its two classes."""
        classes = np.unique(labels)
        weights = [
            _fit_linear_svm(features[labels == first], features[labels == second], cost)
            for first, second in combinations(classes, 2)
        ]
        return cls(
            classes, np.array(weights, np.float32).reshape(-1, features.shape[1])
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class and a confidence based on its minimum margin, which also breaks ties."""
        num_classes = len(self.classes)
        rows = np.arange(len(features))
        first, second = np.triu_indices(num_classes, 1)
        margins = np.full((len(rows), num_classes, num_classes), np.inf)
        # Unlike matrix multiplication, einsum sums each row in the same order regardless of the rest of the batch.
        margins[:, first, second] = np.einsum("rf,mf->rm", features, self.machines)
        margins[:, second, first] = -margins[:, first, second]
        confidence = sigmoid(4 * margins.min(axis=2))
        best_class = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return self.classes[best_class], confidence[rows, best_class]


@dataclass(frozen=True)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    bits: int
    families: Tournament
    languages: Mapping[str, Tournament]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the predicted language and confidence score for each text."""
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.languages:
            features = gram_profiles(texts, self.bits)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            family, family_score = self.families.decide(features)
            for name, classifier in self.languages.items():
                mask = has_letter & (family == name)
                language[mask], score[mask] = classifier.decide(features[mask])
            score *= family_score
        return to_struct_array(lang_pred=pa.array(language, pa.string()), score=score)


def fit_language_model(
    documents: DataFrame,
    label: str = "lang",
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
    sample_rows: int = 4000,
    bits: int = 12,
    cost: float = 10.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train a language classifier on at most ``sample_rows`` documents, balanced across the languages in ``label``.

    Texts are hashed into ``2 ** bits`` features, and ``cost`` is the SVM C parameter, trading training error against
    margin width. Rows with a null id or label are skipped. If no rows remain, the model has no languages.
    """
    labels = documents.withColumn(label, documents[label].cast("string"))
    sample = labelled_sample(
        documents, labels, label, sample_rows, id_column, text_column
    )
    rows, features = collect_features(
        sample, partial(gram_profiles, bits=bits), 2**bits
    )
    language = rows["label"].to_numpy()
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    family = np.array([family_by_code.get(code, code) for code in language], object)
    classifiers = {
        name: Tournament.fit(features[family == name], language[family == name], cost)
        for name in set(family)
    }
    return LanguageModel(bits, Tournament.fit(features, family, cost), classifiers)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only each row's full text and no shuffle.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no
    languages. Exact ties go to the name that sorts first. Duplicate rows get identical predictions.
    """
    return with_struct_fields(
        documents,
        map_texts(
            model.predict, "lang_pred string, score double", sanitize_text(text_column)
        ),
    )


def gram_profiles(texts: pa.Array, bits: int) -> np.ndarray:
    """Return a unit-norm feature vector per text: the square roots of its hashed byte n-grams' relative frequencies."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    data, bounds = from_binary_array(
        pc.binary_join_element_wise(padding, normalize_letters(texts), padding, "")
    )
    data = np.append(data, np.frombuffer(padding.encode(), np.uint8))
    row_offsets = row_indices(np.diff(bounds)) << bits
    counts = np.zeros(len(texts) << bits)
    ngrams = np.ones(bounds[-1], np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | data[offset : offset + bounds[-1]]
        counts += np.bincount(
            row_offsets + (ngrams * _NGRAM_HASH_MULTIPLIER >> 32 - bits),
            minlength=len(counts),
        )
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True), dtype=np.float32)


def _fit_linear_svm(
    positives: np.ndarray, negatives: np.ndarray, cost: float
) -> np.ndarray:
    """Return the weights that minimise the L2-regularized squared hinge loss, with balanced class weights.

    No intercept is fitted because it would dominate predictions for short texts, whose margins are small.
    """
    mean_class_size = (len(positives) + len(negatives)) / 2

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = weights @ weights / 2
        gradient = weights.copy()
        for sign, samples in ((1, positives), (-1, negatives)):
            class_weight = cost * mean_class_size / len(samples)
            hinge = np.maximum(0, 1 - sign * (samples @ weights.astype(np.float32)))
            loss += class_weight * float(hinge @ hinge)
            gradient -= 2 * class_weight * sign * (hinge @ samples)
        return loss, gradient

    return minimise_lbfgs(objective, np.zeros(positives.shape[1]), tolerance=1e-4)
