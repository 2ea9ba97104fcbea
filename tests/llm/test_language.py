"""Tests for language classifier optimisation, calibration and predictions."""

import numpy as np
import pytest

from riskframe.llm.ftrl import (
    FtrlSettings,
    SparseVector,
    fit_ftrl,
    fit_temperature,
    softmax,
)
from riskframe.llm.language import identify_languages, train_language_model
from riskframe.llm.sampling import sample_texts, sample_texts_per_label
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.made_up import SYLLABLES, documents, generate_text


def test_identifies_unseen_texts_and_marks_texts_without_words_undetermined(
    spark, language_model
):
    cases = [
        (generate_text(seed, 12, language).upper(), language)
        for language in SYLLABLES
        for seed in range(100, 130)
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 3 🙂", "und"),
        ("0 " * 600_000 + generate_text(1, 9, "cc"), "cc"),
    ]
    rows = (
        identify_languages(
            documents(spark, [text for text, _ in cases]), language_model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in rows] == [language for _, language in cases]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )


def test_idf_uses_all_rows_and_model_is_independent_of_partitioning(spark):
    rows = [
        (generate_text(seed, 9, language), language)
        for language in SYLLABLES
        for seed in range(50)
    ]
    docs = create_local_df(
        spark, [*rows, ("unlabelled", None), (None, "aa")], "text string, lang string"
    )
    model, repartitioned_model = (
        train_language_model(docs.repartition(n_partitions), sample_rows=30)
        for n_partitions in (1, 7)
    )
    assert model.idf.max() == pytest.approx(1 + np.log(1 + len(rows)))
    assert model.idf.min() == 1
    assert (
        np.array_equal(model.weights, repartitioned_model.weights)
        and model.temperature == repartitioned_model.temperature
    )


@pytest.mark.parametrize(
    ("label", "answer"), [(None, ("und", 0.0)), ("aa", ("aa", 1.0))]
)
def test_training_with_zero_or_one_language(spark, label, answer):
    docs = create_local_df(spark, [("word", label)], "text string, lang string")
    assert_rows_equal(
        identify_languages(docs, train_language_model(docs)).select(
            "lang_pred", "score"
        ),
        [answer],
    )


def test_samples_respect_row_limit_and_are_deduplicated(spark):
    df = spark.range(9000).selectExpr(
        "string(greatest(id, 5000)) AS text", "IF(id < 8995, 'many', 'few') AS label"
    )
    assert sample_texts(df, 50).select("text").distinct().count() == 50
    assert_rows_equal(
        sample_texts_per_label(df, 40).distinct().groupBy("label").count(),
        [("many", 20), ("few", 5)],
    )


def test_ftrl_recovers_class_probabilities_and_l1_zeroes_noise_weights():
    rng = np.random.default_rng(0)
    probabilities = np.array([[0.7, 0.2, 0.1], [0.1, 0.3, 0.6]])
    signals = rng.integers(2, size=3000)
    classes = np.array([rng.choice(3, p=probabilities[signal]) for signal in signals])
    examples = [
        SparseVector(np.array([signal, 2 + rng.integers(500)]), np.ones(2))
        for signal in signals
    ]
    weights = fit_ftrl(
        examples, classes, (502, 3), FtrlSettings(alpha=0.1, l1=4, epochs=1)
    )
    assert softmax(weights[:2]) == pytest.approx(probabilities, abs=0.05)
    assert (weights[2:] == 0).mean() > 0.98


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    classes = np.array(
        [rng.choice(3, p=probabilities) for probabilities in softmax(logits)]
    )
    assert fit_temperature(5 * logits, classes) == pytest.approx(5, rel=0.1)


def test_samples_of_long_texts_respect_byte_limit(spark):
    rows = [
        (f"{index:04d}".ljust(1000, "x"), label)
        for label in ("aa", "bb")
        for index in range(50)
    ]
    df = create_local_df(
        spark, [*rows, ("y" * 20_000, "aa")], "text string, label string"
    )
    sample, repartitioned_sample = (
        sample_texts(df.select("text").repartition(n_partitions), 100, 10_500).collect()
        for n_partitions in (1, 5)
    )
    assert [len(row.text) for row in sample] == [1000] * 10
    assert sample == repartitioned_sample
    assert_rows_equal(
        sample_texts_per_label(df, 200, 10_500).groupBy("label").count(),
        [("aa", 5), ("bb", 5)],
    )
