"""Tests for text statistics, quality rules and rule ordering in the filter cascade."""

import random

from pyspark.sql import functions as F

from riskframe.llm import quality
from riskframe.llm.quality import QualityRule
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é", "🙂", "#|", " ", " ", " ", "\n", "\r", "\xa0"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150_000),
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(300)),
    ]
    expected = [
        (doc_id, *brute_force.text_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        quality.add_text_statistics(documents(spark, texts)).drop("text"), expected
    )


def test_default_rules_reject_low_quality_text_and_keep_prose(spark):
    tokens = brute_force.split_words(generate_text(1))
    cases = [
        *((generate_text(2, 50, language), None) for language in SYLLABLES),
        (None, "too_short"),
        (generate_text(2, 49), "too_short"),
        (f"{generate_text(3, 40)} {generate_text(3, 40)}", "repeated_phrases"),
        (" ".join(token * 9 for token in tokens), "odd_word_length"),
        (
            generate_text(4).replace("\n", " ")
            + "".join(f"\nmenu\n{word}" for word in tokens[:6]),
            "repeated_lines",
        ),
        (
            " ".join(f"{token} {index:012}" for index, token in enumerate(tokens)),
            "few_letters",
        ),
        (" | ".join(tokens), "many_symbols"),
        (generate_text(5).upper(), "shouting"),
        (f"{generate_text(6)} Lorem ipsum dolor", "placeholder"),
    ]
    docs = documents(spark, [text for text, _ in cases])
    assert_rows_equal(
        quality.run_cascade(docs, quality.DEFAULT_RULES).select("text", "rejected_by"),
        cases,
    )
    expected = [(text, rule is None) for text, rule in cases]
    assert_rows_equal(
        quality.apply_quality_rules(docs).select("text", "kept"), expected
    )


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost(spark):
    def expensive_predicate(text):
        return F.length(F.sha2(F.repeat(text, 3000), 512)) > 0

    rules = [
        QualityRule("never", lambda text, _: ~expensive_predicate(text)),
        QualityRule(
            "slow_but_broad",
            lambda text, tokens: expensive_predicate(text) & (F.size(tokens) <= 80),
        ),
        QualityRule(
            "echo",
            lambda text, tokens: expensive_predicate(text) & (F.size(tokens) <= 50),
        ),
        QualityRule("quick", lambda _, tokens: F.size(tokens) <= 60),
    ]
    plan = quality.plan_cascade(
        documents(spark, [generate_text(n, n) for n in range(1, 101)]), rules=rules
    )
    assert [(step.rule.name, step.rejection_rate) for step in plan[:2]] == [
        ("quick", 0.6),
        ("slow_but_broad", 0.5),
    ]
    assert [step.rejection_rate for step in plan[2:]] == [0, 0]
    assert [
        step.rule for step in quality.plan_cascade(documents(spark, []), rules=rules)
    ] == rules


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule("trap", lambda text, _: F.raise_error(text).isNull())
    rules = [QualityRule("all", lambda text, _: F.length(text) >= 0), raising_rule]
    assert_rows_equal(
        quality.run_cascade(documents(spark, ["a", None]), rules).select("rejected_by"),
        [("all",)] * 2,
    )
