"""Tests for SimHash fingerprints, Hamming pairs and near-duplicate groups against brute-force results."""

import random
import re

import pytest
from pyspark.sql import functions as F

from riskframe.llm.components import connected_components
from riskframe.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    find_near_duplicate_groups,
    simhash,
)
from riskframe.runtime.session import session_settings
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal, get_query_plan
from tests.llm import brute_force
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


def test_fingerprints_match_brute_force():
    for text in [
        *EDGE_CASE_TEXTS,
        "a tie of four",
        generate_text(1, 500).title(),
        generate_text(2, 60_000),
    ]:
        assert simhash((text or "").encode()) % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize(
    ("distance", "n_segments", "crowd"),
    [(2, 2, 512), (2, 2, 3), (3, 3, 40), (1, 4, 0), (0, 2, 1)],
)
def test_hamming_pairs_match_brute_force(spark, distance, n_segments, crowd):
    rng = random.Random(1)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [0, 1, 15, 16, 21, 31, 32, 42, 48, 62, 63]
    unsigned = {
        rng.choice(centres)
        ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for _ in range(400)
    }
    fingerprints = [value - 2**63 for value in unsigned]
    pairs_df = find_hamming_pairs(
        create_local_df(spark, zip(fingerprints), "fingerprint bigint"),
        distance,
        n_segments,
        crowd,
    )
    assert {
        tuple(sorted(pair)) for pair in pairs_df.collect()
    } == brute_force.close_pairs(fingerprints, distance)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    edges = [
        *((node, node + 1) for node in range(100)),
        *((-1, -node) for node in range(1, 300)),
    ]
    edges += [(500, 501), (501, 500)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    groups = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    nodes = {node for edge in edges for node in edge}
    assert sum(len(members) for _, members in groups) == len(nodes)
    assert {frozenset(members) for _, members in groups} == brute_force.components(
        nodes, edges
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = generate_text(1, 20_000)
    other_text = generate_text(2)
    rows = [
        (5, long_text),
        (3, long_text + " more"),
        (None, long_text),
        (7, other_text),
        (7, other_text),
        (7, "else"),
        (9, None),
        (8, " "),
    ]
    docs = create_local_df(
        spark, [*rows, (None, "alone")], "doc_id bigint, text string"
    )
    expected_groups = [
        (5, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 8),
        (8, 8),
        (None, None),
    ]
    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("fingerprint"), expected_groups
    )
    assert_rows_equal(
        drop_near_duplicates(docs),
        [rows[1], (7, other_text), (7, "else"), (8, " "), (None, "alone")],
    )


def test_deduplication_shuffles_text_column_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            drop_near_duplicates(
                spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
            )
        )
    assert len(re.findall(r"\) Exchange\nInput .*text#", plan)) == 1
