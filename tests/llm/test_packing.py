"""Tests that sequence packing includes each token once, fills windows and is independent of partitioning."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskframe.llm import tokenization
from riskframe.llm.packing import PackingPlan, assemble_sequences, pack_documents
from riskframe.llm.tiers import balance_steps, pack_tiers
from riskframe.runtime.session import session_settings
from tests.helpers import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

PLAN = PackingPlan(end_id=1, tiers=(16, 64, 256), ranks=2, pool_bytes=20_000)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 100)), st.sets(st.sampled_from([1, 4, 8, 32]), min_size=1)
)
@example([2, 3], {4})
def test_packs_each_token_once_with_at_most_one_partial_window(lengths, tiers):
    windows = pack_tiers(lengths, tiers)
    pieces = [piece for window in windows for piece in window.pieces]
    packed_positions = [
        (doc_index, start + offset)
        for doc_index, start, length in pieces
        for offset in range(length)
    ]
    assert sorted(packed_positions) == [
        (doc_index, position)
        for doc_index, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(
        0 <= window.gap() < window.size and window.size in tiers for window in windows
    )
    assert sum(window.gap() > 0 for window in windows) <= 1


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    windows = pack_tiers([13, 3, 2, 2, 16 + 9, 7, 4], tiers=(4, 16))
    shapes = sorted(
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    )
    assert shapes == [(4, [2, 2]), (4, [4]), (16, [9, 7]), (16, [13, 3]), (16, [16])]


def test_steps_balance_token_count_and_attention_cost_across_ranks():
    windows = pack_tiers(
        (1 + np.random.default_rng(0).lognormal(4, 1.2, 5000)).astype(int).tolist(),
        (64, 256),
    )
    steps = list(balance_steps(windows, 256, ranks=4))
    assert sum(len(rank) for step in steps for rank in step) == len(windows)
    assert all(
        len({window.size for rank in step for window in rank}) == 1 for step in steps
    )
    assert (
        sum(
            any(sum(window.size for window in rank) != 256 for rank in step)
            for step in steps
        )
        <= 2
    )
    costs = np.array(
        [
            [sum(window.attention_cost() for window in rank) for rank in step]
            for step in steps
        ]
    )
    assert costs.max(axis=1).sum() < 1.01 * costs.mean(axis=1).sum()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("memory", [0, 10**8])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, memory):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", memory)
    path = tokenization.get_tokenizer_path(name)
    encoder = tokenization.TextEncoder(Path(path).read_text())
    reference_tokenizer = Tokenizer.from_file(path)
    texts = [
        text or ""
        for text in (
            *EDGE_CASE_TEXTS,
            generate_text(1, 3000, "bb"),
            generate_text(2, 50, "cc").upper(),
        )
    ]
    for batch in (texts[::2], texts, ["a control \x01 character", "new words"]):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in batch
        ]
        assert encoder.encode(pa.array(batch, pa.binary())).to_pylist() == expected


def test_packed_pieces_reconstruct_documents_and_sequences(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 20_000),
        *(generate_text(seed, seed % 70) for seed in range(300)),
    ]
    packed_table = pack_documents(
        documents(spark, texts), tokenizer_path, PLAN
    ).toArrow()
    ids_by_document = defaultdict(list)
    ids_by_sequence = defaultdict(list)
    for piece in packed_table.sort_by("start").to_pylist():
        assert (piece["start"], piece["length"]) == (
            len(ids_by_document[piece["doc_id"]]),
            len(piece["ids"]),
        )
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece["ids"], "<u4"))
        ids_by_document[piece["doc_id"]] += piece["ids"]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    assert ids_by_document == {
        doc_id: [*reference_tokenizer.encode(text or "").ids, 1]
        for doc_id, text in enumerate(texts)
    }

    for piece in packed_table.sort_by("offset").to_pylist():
        assert piece["offset"] == len(ids_by_sequence[piece["sequence_id"]])
        assert piece["doc_tokens"] == len(ids_by_document[piece["doc_id"]])
        ids_by_sequence[piece["sequence_id"]] += piece["ids"]
    sequences = assemble_sequences(spark.createDataFrame(packed_table)).collect()
    assert {row.sequence_id: row.ids for row in sequences} == ids_by_sequence
    assert (
        0.99
        < sum(len(row.ids) for row in sequences)
        / sum(row.context_size for row in sequences)
        <= 1
    )


def test_packing_with_skewed_pool_is_independent_of_partitioning_and_batch_size(
    spark, tokenizer_path
):
    duplicates_df = spark.range(900).selectExpr(
        "-1L AS doc_id", "'the same row' AS text"
    )
    docs = documents(spark, [generate_text(seed, 30) for seed in range(100)]).union(
        duplicates_df
    )
    baseline = pack_documents(docs.coalesce(1), tokenizer_path, PLAN).toArrow()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            pack_documents(docs.repartition(5), tokenizer_path, PLAN), baseline
        )
    pieces = baseline.to_pandas()
    assert pieces.length[pieces.doc_id == -1].sum() == 900 * 4
    assert not pieces.duplicated(["sequence_id", "offset"]).any()
