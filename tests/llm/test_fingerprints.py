"""Tests comparing bottom-k sketches with exact shingle sets."""

import pytest
from pyspark.sql import functions as F

from riskframe.llm import fingerprints
from riskframe.llm.fingerprints import fingerprint_documents, merge_sketches
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


def estimate_overlap_metrics(spark, pairs):
    pairs_df = create_local_df(
        spark,
        [(key, *pair) for key, pair in enumerate(pairs)],
        "key int, a string, b string",
    )
    sketches_df = fingerprint_documents(
        fingerprint_documents(pairs_df, "a", into="a"), "b", into="b"
    )
    metrics = [
        fingerprints.estimate_jaccard("a", "b"),
        fingerprints.estimate_containment("a", "b"),
        fingerprints.estimate_distinct_shingles("a"),
    ]
    return [tuple(row) for row in sketches_df.orderBy("key").select(*metrics).collect()]


def compute_exact_overlap_metrics(left, right):
    a, b = (
        set(brute_force.shingles((text or "").lower(), 5)) for text in (left, right)
    )
    return (
        len(a & b) / len(a | b) if a | b else 1,
        len(a & b) / len(a) if a else 1,
        len(a),
    )


def test_metrics_are_exact_for_small_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30),
        generate_text(1, 30).upper(),
        generate_text(1, 30) + " " + generate_text(2, 20),
    ]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_overlap_metrics(spark, pairs) == [
        pytest.approx(compute_exact_overlap_metrics(*pair)) for pair in pairs
    ]


def test_metrics_are_within_sampling_error_for_large_texts(spark):
    pairs = [
        (
            generate_text(n, 3000) + " " + generate_text(-n, 500 * n),
            generate_text(n, 3000) + " " + generate_text(99, 2000),
        )
        for n in range(1, 9)
    ]
    for (jaccard, containment, n_shingles), pair in zip(
        estimate_overlap_metrics(spark, pairs), pairs
    ):
        expected = compute_exact_overlap_metrics(*pair)
        assert (jaccard, containment) == pytest.approx(expected[:2], abs=0.15)
        assert n_shingles == pytest.approx(expected[2], rel=0.3)


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark):
    tokens = brute_force.split_words(generate_text(3, 2000))
    chunks = [
        ("whole", " ".join(tokens[start : start + 204]))
        for start in range(0, 2000, 200)
    ]
    sketches_df = fingerprint_documents(
        create_local_df(
            spark, [*chunks, *chunks, (None, None)], "group string, text string"
        )
    )
    (full_sketch,) = (
        fingerprint_documents(documents(spark, [" ".join(tokens)]))
        .select("sketch")
        .first()
    )
    assert len(full_sketch) == fingerprints.SKETCH_SIZE
    assert_rows_equal(
        merge_sketches(sketches_df, ["group"]), [("whole", full_sketch), (None, [])]
    )
    assert all(
        row[0] == full_sketch
        for row in sketches_df.select(
            fingerprints.union_sketches("sketch", F.lit(full_sketch))
        ).collect()
    )
