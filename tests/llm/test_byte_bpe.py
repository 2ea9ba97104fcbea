"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from riskframe.llm.byte_bpe import BytePairCodec, decode_ids, encode_texts, read_ranks
from riskframe.runtime.workspace import create_local_df
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import build_tiktoken_encoding
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def codec(ranks_path):
    return BytePairCodec(read_ranks(ranks_path))


@pytest.fixture(scope="module")
def library(ranks_path):
    return build_tiktoken_encoding(ranks_path)


def assert_matches_tiktoken(codec, encoding, texts):
    ids = codec.encode(pa.array(texts, pa.binary()))
    assert ids.to_pylist() == [encoding.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=40)
@given(texts=st.lists(st.text(st.characters(exclude_categories=["Cs"])), min_size=1))
def test_arbitrary_texts_match_tiktoken(codec, library, texts):
    assert_matches_tiktoken(codec, library, texts)


def test_splitting_matches_tiktoken_for_all_letters_and_digits(codec, library):
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    # After a letter or digit the contraction is a single pre-token, whereas a symbol absorbs the apostrophe.
    texts = [
        "'s ".join(characters[start : start + 1000]) + "'s"
        for start in range(0, len(characters), 1000)
    ]
    assert_matches_tiktoken(codec, library, texts)


def test_pretokens_of_varying_length_match_tiktoken(codec, library):
    rng = random.Random(0)
    lengths = [*range(1, 70), 255, 256, 257, 512, 513, 5000]
    alphabets = ["a", " ", "=-", "ab", "etaoinshr", "0123456789", "éß字"]
    assert_matches_tiktoken(
        codec,
        library,
        [
            "".join(rng.choices(alphabet, k=n))
            for n in lengths
            for alphabet in alphabets
        ],
    )


@pytest.mark.parametrize("seed", range(8))
def test_matches_tiktoken_when_merged_token_outranks_its_parts(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *tokens]
        )
    }
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in (2, 3, 4, 5, 9, 30, 700)
        for alphabet in ("a", "ab", "aaab")
    ]
    assert_matches_tiktoken(BytePairCodec(ranks), build_tiktoken_encoding(ranks), texts)


def test_very_long_pretoken_round_trip(codec):
    texts = pa.array(["a" * 1_000_000, "ab" * 300_000], pa.binary())
    assert codec.decode(codec.encode(texts)) == texts


def test_dataframe_round_trip(spark, ranks_path, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000, "bb")]
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    encoded_df = encode_texts(documents(spark, texts).coalesce(2), ranks_path)
    assert_rows_equal(decode_ids(encoded_df, ranks_path).drop("text"), expected)


def test_decode_handles_null_empty_and_out_of_range_ids(spark, ranks_path, library):
    cases = [
        (None, b""),
        ([], b""),
        ([300, None, 301], library.decode_bytes([300, 301])),
    ]
    cases += [([-1], None), ([1, 10**7], None)]
    df = create_local_df(
        spark,
        [(key, ids) for key, (ids, _) in enumerate(cases)],
        "key int, ids array<int>",
    )
    assert_rows_equal(
        decode_ids(df.coalesce(1), ranks_path).drop("ids"),
        enumerate(expected for _, expected in cases),
    )
