"""Tests for the language, toxicity and quality classifiers. All texts, languages and toxic terms are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteolake.llm import queries
from meteolake.llm.language import Tournament, fit_language_model, identify_languages
from meteolake.llm.quality_classifier import (
    fit_quality_model,
    fit_temperature,
    score_quality,
)
from meteolake.llm.random_indexing import learn_word_vectors
from meteolake.llm.toxicity import fit_severity_model, grade_toxicity
from meteolake.llm.training import labelled_sample, minimise_lbfgs, sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

SYLLABLES = {
    "es": ("ci", "ón", "la", "que", "do", "ña"),
    "pt": ("ci", "ão", "la", "que", "do", "nha"),
    "it": ("ci", "one", "la", "che", "to", "gna"),
    "de": ("sch", "ung", "ber", "ei", "ü"),
    "xx": ("жи", "ло", "ка", "ну"),
}


def labels(spark, values, label_column):
    return table(spark, list(enumerate(values)), f"doc_id bigint, {label_column} int")


def edge_case_rows(spark):
    """Create a DataFrame of edge-case texts, a duplicate row and a null-ID row, with colliding column names."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    return with_clashing_columns(
        table(spark, [*rows, rows[-1], (None, "ba ko", None, None)])
    )


def test_labelled_sample_is_bounded_and_keeps_rare_labels(spark):
    df = table(
        spark,
        [
            (n, "t", "rare" if n < 5 else "usual" if n < 400 else None, None)
            for n in range(450)
        ]
        * 2,
    )
    sample = labelled_sample(df, df, "lang", 40, "doc_id", "text")
    assert sorted(sample.groupBy("label", "label_rows").count().collect()) == [
        ("rare", 5, 5),
        ("usual", 395, 35),
    ]


def test_lbfgs_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 100 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 400 * x * (y - x * x), 200 * (y - x * x)]
        )

    assert minimise_lbfgs(rosenbrock, np.zeros(2), steps=500) == pytest.approx(
        [1, 1], abs=1e-3
    )


@pytest.fixture(scope="module")
def language_model(spark):
    codes = list(SYLLABLES) * 20
    return fit_language_model(
        table(
            spark,
            [
                (n, generate_prose(n, 40, SYLLABLES[code]), code, None)
                for n, code in enumerate(codes)
            ],
        )
    )


def test_distinguishes_languages_in_same_family(spark, language_model):
    assert list(language_model.families.classes) == ["germanic", "romance", "xx"]
    assert len(language_model.languages["romance"].machines) == 3
    codes = list(SYLLABLES) * 10
    texts = [
        generate_prose(1000 + n, 15, SYLLABLES[code]).upper()
        for n, code in enumerate(codes)
    ]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(
            identify_languages(documents(spark, texts), language_model)
        )
    ] == codes


def test_language_id_uses_full_text(spark, language_model):
    text = generate_prose(1, 5000, SYLLABLES["de"]) + generate_prose(
        2, 200_000, SYLLABLES["pt"]
    )
    assert (
        identify_languages(documents(spark, [text]), language_model).first().lang_pred
        == "pt"
    )


def test_language_is_undetermined_for_texts_without_letters(spark, language_model):
    rows = identify_languages(edge_case_rows(spark), language_model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in SYLLABLES and 0 < row.score <= 1
            if has_letter
            else row.lang_pred == "und"
        )


def test_tournament_tie_resolves_to_first_class():
    winner, confidence = Tournament(np.array(["a", "b", "c"]), np.zeros((3, 2))).decide(
        np.ones((1, 2))
    )
    assert (winner[0], confidence[0]) == ("a", 0.5)


def test_language_model_handles_single_class_or_empty_training_set(spark):
    df = table(
        spark, [(1, "ba ko", "de", None), (2, None, "de", None), (3, "ko", None, None)]
    )
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(identify_languages(df, fit_language_model(df)))
    ] == ["de", "und", "de"]
    empty_model = fit_language_model(documents(spark, []))
    assert {row[-2:] for row in identify_languages(df, empty_model).collect()} == {
        ("und", 0)
    }
    assert identify_languages(documents(spark, []), empty_model).collect() == []


def generate_toxic_text(seed, grade, num_words=80):
    rng = random.Random(seed)
    stems = {0: [], 1: ["grump"] * 3, 2: ["snarx"] * 3, 5: ["snarx", "fyzzq"] * 3}[
        grade
    ]
    return " ".join(
        [
            generate_prose(seed, num_words),
            *(stem + rng.choice(["", "y", "ish", "er"]) for stem in stems),
        ]
    )


@pytest.fixture(scope="module")
def severity_model(spark):
    grades = [0, 0, 0, 0, 0, 0, 1, 2, 5] * 40
    texts = [generate_toxic_text(i, grade) for i, grade in enumerate(grades)]
    return fit_severity_model(
        documents(spark, [*texts, None]), labels(spark, [*grades, 0, None], "toxic")
    )


def test_severity_model_learns_ordered_thresholds_and_predicts_grades(
    spark, severity_model
):
    assert (
        list(severity_model.grades) == [0, 1, 2, 5]
        and (np.diff(severity_model.thresholds) > 0).all()
    )
    grades = [0, 1, 2, 5] * 10
    texts = [
        generate_toxic_text(1000 + i, grade).title() for i, grade in enumerate(grades)
    ]
    rows = collect_sorted_by_id(grade_toxicity(documents(spark, texts), severity_model))
    assert [(row.grade, row.toxic) for row in rows] == [
        (grade, grade > 0) for grade in grades
    ]
    assert [row.severity for row in rows] == pytest.approx(grades, abs=0.3)


def test_detects_toxicity_at_end_of_long_text(spark, severity_model):
    df = documents(
        spark, [generate_toxic_text(1, 0, 200_000), generate_toxic_text(1, 5, 200_000)]
    )
    assert [
        row.toxic for row in collect_sorted_by_id(grade_toxicity(df, severity_model))
    ] == [False, True]


def test_edge_case_texts_are_not_toxic(spark, severity_model):
    rows = grade_toxicity(edge_case_rows(spark), severity_model).collect()
    assert [(row.toxic, row.grade) for row in rows] == [(False, 0)] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert grade_toxicity(documents(spark, []), severity_model).collect() == []


@pytest.mark.parametrize("grades, severity", [([], 0), ([3, 3], 3), ([0, 1], 0.5)])
def test_severity_model_handles_uninformative_training_set(spark, grades, severity):
    df = documents(spark, ["same", "same"])
    graded = grade_toxicity(df, fit_severity_model(df, labels(spark, grades, "toxic")))
    assert graded.first().severity == pytest.approx(severity, abs=0.01)


def test_words_in_same_context_have_similar_vectors(spark):
    texts = [f"the {word} fell all night" for word in ("rain", "snow")] + [
        "we ate bread with jam"
    ]
    vectors = learn_word_vectors(documents(spark, texts * 3))
    rain, snow, bread = vectors.pool(pa.array(["rain", "snow", "bread"]))[:, :64]
    assert rain @ snow > 2 * abs(rain @ bread)
    assert (
        learn_word_vectors(documents(spark, texts * 3).repartition(5)).spellings
        == vectors.spellings
    ).all()


def generate_quality_sample(seed):
    words = generate_prose(seed).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:4] * 20),
        " ".join(sorted(words[:8] * 10)),
    ]
    return low_quality_texts[seed // 3 % 4] if seed % 3 == 0 else generate_prose(seed)


def test_quality_model_predicts_labels_and_scores_edge_cases(spark):
    quality_labels = [int(seed % 3 > 0) for seed in range(360)]
    corpus = documents(spark, [generate_quality_sample(seed) for seed in range(360)])
    model = fit_quality_model(
        corpus, labels(spark, [*quality_labels[:300], None], "quality")
    )
    assert [
        row.predicted for row in collect_sorted_by_id(score_quality(corpus, model))
    ] == quality_labels
    rows = score_quality(edge_case_rows(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    assert all(
        0 < row.score < 1 if row.text and row.text.strip() else row.score == 0
        for row in rows
    )
    mostly_low_quality = documents(
        spark,
        [generate_prose(1, 2000) + " | ".join(generate_prose(2, 100_000).split())],
    )
    assert score_quality(mostly_low_quality, model).first().predicted == 0
    assert score_quality(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("verdicts, predicted", [([], 1), ([1, 1], 1), ([0], 0)])
def test_quality_model_handles_single_class_or_empty_training_set(
    spark, verdicts, predicted
):
    df = documents(spark, [generate_prose(1), generate_prose(2)])
    model = fit_quality_model(
        df.limit(len(verdicts)), labels(spark, verdicts, "quality")
    )
    assert score_quality(df, model).first().predicted == predicted


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets, np.ones(len(targets))) == pytest.approx(
        3, rel=0.05
    )


def holdout_accuracy(df, is_correct_expr):
    return (
        df.filter(queries.held_out())
        .agg(F.avg(F.expr(is_correct_expr).cast("int")))
        .first()[0]
    )


def test_holdout_accuracy_on_sample_corpus(spark, sample_lake):
    corpus, ground_truth = (
        queries.read_corpus(spark, sample_lake, name)
        for name in ("documents", "labels")
    )
    assert (
        holdout_accuracy(
            queries.language_id(spark, sample_lake).join(corpus, "doc_id"),
            "lang = lang_pred",
        )
        > 0.98
    )
    assert (
        holdout_accuracy(
            queries.quality_classifier(spark, sample_lake).join(ground_truth, "doc_id"),
            "quality = predicted",
        )
        > 0.97
    )
    graded = grade_toxicity(
        corpus, fit_severity_model(corpus, ground_truth.filter(~queries.held_out()))
    )
    assert (
        holdout_accuracy(
            graded.drop("toxic").join(ground_truth, "doc_id"), "grade = toxic"
        )
        > 0.93
    )
