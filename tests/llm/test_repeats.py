"""Tests for suffix sorting and substring deduplication against brute-force reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.anchors import anchor_length, find_anchored_runs
from riskframe.llm.repeats import remove_duplicate_substrings
from riskframe.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from riskframe.runtime.session import session_settings
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

REPEAT_UNITS = st.sampled_from([b"a", b"\0", b"\xff", b"ab", b"aab\0"])
REPEATED_RUNS = st.lists(st.tuples(REPEAT_UNITS, st.integers(1, 150)), min_size=1)


def assert_matches_brute_force(spark, texts, window, **options):
    rows = (
        remove_duplicate_substrings(
            documents(spark, texts), min_bytes=window, **options
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (list(map(tuple, row.removed_spans)), row.kept) for row in rows
    ] == brute_force.repeats(texts, window)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None)
@given(REPEATED_RUNS, st.sampled_from([20, 300, 10_000]))
def test_concatenated_buckets_form_suffix_array(runs, bucket_size):
    text = b"".join(unit * count for unit, count in runs)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).sorted_buckets(
        np.arange(len(text)), bucket_size
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_bucket_size_is_bounded_when_all_bytes_are_equal():
    buckets = list(
        SuffixSorter(np.ones(50_000, np.uint8)).sorted_buckets(np.arange(50_000), 1000)
    )
    assert max(map(len, buckets)) < 3000
    assert np.array_equal(np.concatenate(buckets), np.arange(50_000)[::-1])


def test_each_window_belongs_to_one_run_and_identical_windows_share_anchor():
    text = generate_text(1, 6000).encode()
    offsets = np.array([0, 0, len(text), len(text) + 3, 2 * len(text) + 3])
    runs = find_anchored_runs(
        np.frombuffer(text + b"xyz" + text, np.uint8), offsets, 200
    )
    first_runs, second_runs = (
        np.array(runs)[1:, runs.string == string_index] for string_index in (1, 3)
    )
    assert np.array_equal(first_runs, second_runs)
    assert runs.n_windows.sum() == 2 * (len(text) - 199) > 40 * len(runs.start)
    assert (
        (runs.n_windows - 1 <= runs.anchor_at)
        & (runs.anchor_at <= 200 - anchor_length(200))
    ).all()


def test_removes_only_duplicate_substrings_of_at_least_200_bytes(spark):
    shared_text = generate_text(1)[:200]
    short_text = generate_text(2)[:199]
    split_text = generate_text(3)[:300]
    texts = [
        f"A{shared_text}B",
        f"C{shared_text}D{generate_text(4)}",
        f"E{short_text}F",
        f"G{short_text}H",
        split_text[:150],
        split_text[150:],
        split_text,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "x" * 200,
        "y" * 201,
        "z" * 100_000,
        generate_text(5) + generate_text(6, 30_000) + generate_text(5),
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize(
    ("window", "max_bucket_runs"), [(1, 1000), (12, 1000), (12, 1)]
)
def test_matches_brute_force_on_random_texts_with_two_letter_alphabet(
    spark, window, max_bucket_runs
):
    rng = random.Random(window)
    texts = [
        "unique",
        *("".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(60)),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(
            spark, texts, window, max_bucket_runs=max_bucket_runs
        )


def test_splitting_oversized_buckets_preserves_results(spark):
    rng = random.Random(0)
    shared_text = generate_text(0)[:260]
    excerpts = [
        shared_text[rng.randrange(60) : -rng.randrange(1, 60)] for _ in range(200)
    ]
    texts = [
        generate_text(seed % 150, 30) + excerpt + generate_text(-seed)
        for seed, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, texts, 200, max_bucket_runs=3)


def test_handles_duplicate_and_null_ids_and_respects_utf8_boundaries(spark):
    rows = [
        (1, "twice the same"),
        (1, "twice the same"),
        (1, "xäshared€"),
        (None, "yÄÆshared₿"),
        (None, "z¤shared?"),
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_local_df(spark, rows, "doc_id bigint, text string"),
        min_bytes=6,
        whole_characters=True,
    )
    expected = [(1, ""), (1, ""), (1, "x"), (None, "yÄÆ"), (None, "z?")]
    assert_rows_equal(deduplicated_df.selectExpr("doc_id", "string(kept)"), expected)
