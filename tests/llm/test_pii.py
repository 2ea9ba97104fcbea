"""Tests for the PII patterns, BiLSTM-CRF network and tagger. All addresses and numbers are synthetic."""

import itertools
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from riskframe.llm.batches import CHUNK_SIZE
from riskframe.llm.pii import detection, network
from riskframe.llm.pii.augmentation import generate_synthetic_value
from riskframe.llm.pii.detection import (
    find_personal_data,
    redact_personal_data,
    train_tagger,
)
from riskframe.llm.pii.patterns import (
    PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    is_valid_span,
    find_pattern_spans,
    find_candidate_ranges,
    reading_order,
)
from riskframe.llm.pii.tagger import WINDOW, tag_texts
from riskframe.llm.pii.training import TrainingSettings
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_VALUES = [
    "JO (AT] example [DOT) com",
    "jö[at) b(dot)ü",
    "a@b.c@d.e",
    "a@b.212 555 0142",
    "(21) 2 -- 555 ( ) 0142",
    "abcd::ef",
    "::ffff:1.2.3.4",
    "fe80::1%any zone\n::2%other",
    "x" * WINDOW + "@example.com",
    "jo@" + "example." * 100 + "com",
]


def test_linear_time_search_matches_reference_patterns():
    rng = Random(0)
    fragments = [
        "a",
        "é",
        "@",
        "@",
        ".",
        ".",
        "-",
        "_",
        "+",
        " ",
        "(",
        "1",
        "25",
        "256",
        "0",
        "b.c",
        "1.2.3",
        "+1 23456",
    ]
    fragments += ["4111 1111 1111 1111", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert find_pattern_spans(text) == brute_force.pii_spans(text), text


def test_long_character_runs_do_not_hang_or_overflow():
    text = " x ".join(
        ["a" * 500_000, "7" * 500_000, "1 " * 200_000, "0" * 9000 + "1.2.3.4", "a@b.c"]
    )
    assert [span.kind for span in find_pattern_spans(text)] == ["ip", "email"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = network.BiLstmCrf(
        *(array.astype(float) for array in network.init_network(5, 1, 2, 3, seed=0))
    )
    symbols = rng.integers(5, size=(4, 2))
    tags = np.array([[0, 1], [1, 2], [2, 0], [2, 1]])
    for weights, gradient in zip(
        net, network.loss_and_gradients(net, symbols, tags)[1]
    ):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                weights[index] += delta
                losses.append(network.loss_and_gradients(net, symbols, tags)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-6
            )


def test_decoding_finds_most_likely_path_and_path_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    net = network.BiLstmCrf(
        *(
            rng.normal(size=array.shape)
            for array in network.init_network(5, 1, 2, 3, seed=0)
        )
    )
    symbols = rng.integers(5, size=(4, 1))
    paths = [np.array(path)[:, None] for path in itertools.product(range(3), repeat=4)]
    losses = np.array(
        [network.loss_and_gradients(net, symbols, path)[0] for path in paths]
    )
    assert np.exp(-losses).sum() == pytest.approx(1)
    assert np.array_equal(network.best_tags(net, symbols), paths[losses.argmin()])


def test_tags_unseen_values_exactly_without_false_positives_in_prose(tagger):
    rng, texts, expected = Random(99), [], []
    for seed in range(1000, 1400):
        (kind, value), prefix = generate_synthetic_value(rng), generate_text(
            seed, rng.randint(1, 150)
        )
        texts.append(f"{prefix} {value} {generate_text(-seed, 20)}")
        expected.append(
            [Span(kind, len(prefix) + 1, len(prefix) + 1 + len(value))] if kind else []
        )
    assert (
        np.mean(
            [
                actual_spans == expected_spans
                for actual_spans, expected_spans in zip(
                    tag_texts(tagger, texts), expected
                )
            ]
        )
        > 0.9
    )
    assert not any(
        tag_texts(tagger, [generate_text(seed, 400) for seed in range(2000, 2050)])
    )


def test_value_is_detected_once_regardless_of_window_boundaries(tagger):
    value = "(212) 555-0142"
    filler = generate_text(1, 400)
    starts = range(1, 2 * WINDOW, 3)
    actual = tag_texts(
        tagger, [f"{filler[: start - 1]} {value} {filler[:200]}" for start in starts]
    )
    assert actual == [[Span("phone", start, start + len(value))] for start in starts]


def test_candidate_ranges_cover_all_valid_spans():
    rng = Random(0)
    values = [
        *(value for value in EDGE_CASE_VALUES if len(value) < 40),
        *(generate_synthetic_value(rng)[1] for _ in range(100)),
    ]
    for text in [
        *values,
        *(
            rng.choice(["", " ", "é", ":"]).join(rng.sample(values, 2))
            for _ in range(150)
        ),
    ]:
        covered = {
            position
            for start, end in find_candidate_ranges(text)
            for position in range(start, end)
        }
        all_spans = (
            Span(kind, *bounds)
            for kind in PII_KINDS
            for bounds in itertools.combinations(range(len(text) + 1), 2)
        )
        for span in [
            *find_pattern_spans(text),
            *(span for span in all_spans if is_valid_span(text, span)),
        ]:
            assert covered.issuperset(range(span.start, span.end)) and re.search(
                PREFILTER_PATTERN, text
            ), (text, span)


@pytest.fixture
def windows_per_pass(monkeypatch) -> list[int]:
    window_counts = []

    def best_tags_spy(net, symbols):
        window_counts.append(symbols.shape[1])
        return network.best_tags(net, symbols)

    monkeypatch.setattr("riskframe.llm.pii.tagger.best_tags", best_tags_spy)
    return window_counts


def test_decodes_only_windows_around_candidates(tagger, windows_per_pass):
    filler = f"{generate_text(1, 2000)} 2024-01-31: {generate_text(2, 2000)} "
    actual = detection._detect_spans(
        tagger, [generate_text(0, 2000), f"{filler}(212) 555-0142 {filler}"]
    )
    assert actual == [{}, {Span("phone", len(filler), len(filler) + 14): False}]
    assert sum(windows_per_pass) <= 2


def test_only_prefilter_matches_count_towards_inference_batch_size(
    tagger, windows_per_pass
):
    clean_text = "ka lo " * (CHUNK_SIZE // 10)
    pii_text = "mi jo@example.com ten"
    actual = detection._build_span_arrays(
        tagger, pa.array([clean_text, pii_text] * 4, pa.binary())
    )
    assert [len(spans) for spans in actual] == [0, 1] * 4 and len(windows_per_pass) == 1
    windows_per_pass.clear()
    actual = detection._build_span_arrays(
        tagger, pa.array([clean_text + pii_text] * 4, pa.binary())
    )
    assert [len(spans) for spans in actual] == [1] * 4 and len(windows_per_pass) == 4


def test_detected_spans_match_exhaustive_decoding(spark, tagger):
    def build_expected_spans(text: str, tagged_spans: list[Span]) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        covered = {
            position
            for span in pattern_spans
            for position in range(span.start, span.end)
        }
        extra_spans = [
            span
            for span in tagged_spans
            if is_valid_span(text, span) and set(range(span.start, span.end)) - covered
        ]
        return [
            (*span, span in pattern_spans)
            for span in sorted(pattern_spans + extra_spans, key=reading_order)
        ]

    rng, filler = Random(1), generate_text(1, 400)
    values = [
        *EDGE_CASE_VALUES,
        *(generate_synthetic_value(rng)[1] for _ in range(200)),
    ]
    texts = [*EDGE_CASE_TEXTS, *values, " ".join(values)]
    texts += [
        f"{filler[:offset]} {rng.choice(values)} {filler[: rng.randrange(900)]}"
        for offset in range(2 * WINDOW)
    ]
    non_null_texts = [text or "" for text in texts]
    expected = dict(
        zip(
            texts,
            map(
                build_expected_spans, non_null_texts, tag_texts(tagger, non_null_texts)
            ),
        )
    )
    docs = documents(spark, texts)
    rows = find_personal_data(docs.union(docs), tagger).collect()
    assert len(rows) == 2 * len(texts)
    assert [row.pii_spans for row in rows] == [expected[row.text] for row in rows]


def test_redacts_spans_from_both_patterns_and_tagger(spark, tagger):
    cases = [
        (
            "ka jo.12@mail.example.com lo 10.0.0.1, mi",
            "ka [EMAIL] lo [IP], mi",
            [True, True],
        ),
        (
            "🙂 4111 1111 1111 1111 ten 4111111111111112 sur",
            "🙂 [CARD] ten 4111111111111112 sur",
            [True],
        ),
        (
            "ka (212) 555-0142 lo jo [at] example [dot] com mi",
            "ka [PHONE] lo [EMAIL] mi",
            [False, False],
        ),
        ("ka +1 (212) 555-0142 192.168.47.218 lo", "ka [PHONE] [IP] lo", [False, True]),
        ("ka a@10.0.0.1 lo", "ka [EMAIL] lo", [True, True]),
        (
            "ka 2024-01-31 lo 1.2.3 mi 300.1.2.3 ten",
            "ka 2024-01-31 lo 1.2.3 mi 300.1.2.3 ten",
            [],
        ),
        (None, None, []),
        ("", "", []),
    ]
    docs = documents(spark, [text for text, *_ in cases]).coalesce(1)
    result = redact_personal_data(find_personal_data(docs, tagger), tagger).select(
        "text", "pii_spans.by_pattern"
    )
    assert_rows_equal(result, [case[1:] for case in cases])


def test_tagger_learns_from_labelled_spans(spark):
    rows = [
        (
            f"{generate_text(n, 5)} <<{n:03}>> lo",
            [("card", len(generate_text(n, 5)) + 1, len(generate_text(n, 5)) + 8)],
        )
        for n in range(60)
    ]
    rows += [
        ("odd labels", [None, ("name", 0, 3), ("ip", None, 2), ("ip", 70, 80)]),
        (None, None),
    ]
    docs = spark.createDataFrame(
        rows, "text string, labels array<struct<kind: string, start: int, end: int>>"
    )
    trained_tagger = train_tagger(
        docs, spans="labels", settings=TrainingSettings(steps=60, planted_share=0)
    )
    assert tag_texts(trained_tagger, ["ten sur <<987>> pa"]) == [[Span("card", 8, 15)]]
