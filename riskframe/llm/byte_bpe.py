"""Vectorized byte-level BPE encoding and decoding from a file of merge ranks.

A regex pre-tokenizes each text into pieces. The distinct pieces of a chunk are bucketed by length into padded
matrices of token ids. In each pass, every row merges its leftmost lowest-rank pair, shifts the following tokens
left, and looks up its two new pairs in a hash table. Rows with no remaining merges are dropped from the matrix.
"""

import base64
import itertools
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.llm.batches import (
    CHUNK_SIZE,
    make_chunked_udf,
    decoded,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from riskframe.llm.columns import utf8_bytes, with_struct_fields
from riskframe.llm.splitting import PreTokenizer

# Pre-tokenization regex of the public 50k byte-level vocabularies: contractions, words, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_PADDING = -1
_WIDTHS = (4, 6, 8, 12, 16, 32, 64, 128, 256, 512)


def encode_texts(
    docs: DataFrame,
    ranks_path: str,
    text: str = "text",
    pattern: str = SPLIT_PATTERN,
    into: str = "ids",
) -> DataFrame:
    """Add the column ``into`` with each text's token ids, without truncation. Special tokens are treated as plain text.

    A null or empty text produces an empty array. Rows are encoded independently, with no shuffle, so duplicate
    rows are preserved. Among pairs of equal rank, the leftmost merges first. Other columns are preserved, but
    one named ``into`` is overwritten. Empty input produces an empty result.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path), pattern)
    )
    encode = make_chunked_udf(
        docs.sparkSession,
        lambda texts: codec.value.encode(texts),
        "array<int>",
        2 * CHUNK_SIZE,
    )
    return with_struct_fields(docs, F.struct(encode(utf8_bytes(text)).alias(into)))


def decode_ids(
    docs: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Add the column ``into`` with the bytes decoded from the token ids, which may not be valid UTF-8.

    A null or empty array decodes to empty bytes, and null ids are skipped. An array with an out-of-vocabulary
    id decodes to null. Rows, other columns and empty input are handled as in ``encode_texts``.
    """
    codec = docs.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_ranks(ranks_path))
    )
    decode = make_chunked_udf(
        docs.sparkSession, lambda id_lists: codec.value.decode(id_lists), "binary"
    )
    return with_struct_fields(
        docs, F.struct(decode(F.coalesce(as_column(ids), F.array())).alias(into))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ranks file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    entries = (
        line.split(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class BytePairCodec:
    """A BPE encoder and decoder, with a merge table of all token pairs whose concatenation is also a token."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._splitter = PreTokenizer(pattern)
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 2)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([value])] for value in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pairs = _MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token ids. Pieces are deduplicated before merging."""
        piece_lists = pa.array(
            map(self._splitter.split, decoded(texts)), pa.list_(pa.binary())
        )
        pieces = piece_lists.flatten().dictionary_encode()
        ids, offsets = self._encode_pieces(pieces.dictionary)
        piece_idx = pieces.indices.to_numpy()
        counts = np.diff(offsets)[piece_idx]
        text_offsets = lengths_to_offsets(counts)[piece_lists.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            text_offsets, ids[concat_ranges(offsets[piece_idx], counts)]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an unknown id."""
        ids = id_lists.flatten()
        unknown_id = len(self._tokens) - 1
        id_values = ids.fill_null(0).to_numpy().astype(np.int64)
        tokens = self._tokens.take(
            np.where((id_values < 0) | (id_values > unknown_id), unknown_id, id_values)
        )
        if ids.null_count:
            tokens = pc.if_else(ids.is_valid(), tokens, b"")
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(id_lists.value_lengths().to_numpy()), tokens
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the pieces' concatenated token ids and offsets. Merged ids overwrite byte ids, then are compacted."""
        data, offsets = flatten_to_bytes(pieces)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        counts = np.diff(offsets)
        # A piece that is in the vocabulary maps directly to its token, even if no sequence of merges produces it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_PADDING).to_numpy()
        is_token = (vocab_ids != _PADDING) & (counts > 0)
        ids[starts[is_token]], counts[is_token] = vocab_ids[is_token], 1

        lengths = counts.copy()
        for prev_width, width in itertools.pairwise((1, *_WIDTHS)):
            piece_idx = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            matrix = np.full((len(piece_idx), width), _PADDING, np.int32)
            matrix[np.arange(width) < lengths[piece_idx, None]] = ids[
                concat_ranges(starts[piece_idx], lengths[piece_idx])
            ]
            for finished_idx, merged in self._merge_rows(piece_idx, matrix):
                counts[finished_idx] = (merged != _PADDING).sum(axis=1)
                ids[concat_ranges(starts[finished_idx], counts[finished_idx])] = merged[
                    merged != _PADDING
                ]
        for piece in np.flatnonzero(lengths > _WIDTHS[-1]):
            merged = self._merge_long_row(
                ids[offsets[piece] : offsets[piece + 1]].copy()
            )
            ids[starts[piece] : starts[piece] + len(merged)], counts[piece] = (
                merged,
                len(merged),
            )
        return ids[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def _merge_rows(
        self, piece_idx: np.ndarray, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge per row in each pass, yielding the indices and padded rows of fully merged pieces."""
        ranks = np.full(matrix.shape, _NO_MERGE, np.int32)
        ranks[:, :-1] = self._pairs.ranks(matrix[:, :-1], matrix[:, 1:])
        while len(piece_idx):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            can_merge = merged != _NO_MERGE
            yield piece_idx[~can_merge], matrix[~can_merge]
            piece_idx, matrix, ranks, pos, merged = (
                values[can_merge] for values in (piece_idx, matrix, ranks, pos, merged)
            )

            rows = np.arange(len(pos))
            last_col = matrix.shape[1] - 2
            is_unshifted = np.arange(last_col + 1) <= pos[:, None]
            matrix, ranks = (
                np.where(is_unshifted, values[:, :-1], values[:, 1:])
                for values in (matrix, ranks)
            )
            matrix[rows, pos] = merged
            # Out-of-bounds neighbours are treated as padding, so the last column never gets a merge rank.
            ranks[rows, pos - 1] = self._pairs.ranks(
                np.where(pos > 0, matrix[rows, pos - 1], _PADDING), merged
            )
            next_ids = np.where(
                pos < last_col, matrix[rows, np.minimum(pos + 1, last_col)], _PADDING
            )
            ranks[rows, pos] = self._pairs.ranks(merged, next_ids)

    def _merge_long_row(self, row: np.ndarray) -> np.ndarray:
        """Merge a piece too long for a matrix, where one merge per pass would take quadratic time.

        Each pass merges the lowest-rank pairs from left to right, and stops after the first merge that
        creates a pair of even lower rank. The result is the same as merging one pair at a time.
        """
        row = np.concatenate([[_PADDING], row, [_PADDING]]).astype(np.int32)
        ranks = np.append(self._pairs.ranks(row[:-1], row[1:]), np.int32(_NO_MERGE))
        while (rank := ranks.min()) != _NO_MERGE:
            pos = np.flatnonzero(ranks == rank)
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pos, prepend=-2) > 1, pos, 0)
            )
            pos = pos[(pos - run_starts) % 2 == 0]
            merged = np.full(len(pos), rank)
            prev_ids = np.where(np.diff(pos, prepend=-3) == 2, merged, row[pos - 1])
            has_lower_rank = (
                np.minimum(
                    self._pairs.ranks(prev_ids, merged),
                    self._pairs.ranks(merged, row[pos + 2]),
                )
                < rank
            )
            if has_lower_rank.any():
                pos = pos[: has_lower_rank.argmax() + 1]
            row[pos] = rank
            row = np.delete(row, pos + 1)
            ranks = np.delete(ranks, pos + 1)
            pos = pos - np.arange(len(pos))
            for left in (pos - 1, pos):
                ranks[left] = self._pairs.ranks(row[left], row[left + 1])
        return row[1:-1]


class _MergeRankTable:
    """An open-addressing hash table from token id pairs to merge ranks, with vectorized linear probing."""

    _FREE = np.iinfo(np.int64).min

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self._bits = len(ranks).bit_length() + 2
        self._keys = np.full(1 << self._bits, self._FREE)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys = self._key(left, right)
        slots = self._home(keys)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._ranks[slots[is_inserted]] = ranks[is_inserted]
            keys = keys[~is_inserted]
            ranks = ranks[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        slot_keys = self._keys[slots]
        pending = np.flatnonzero((slot_keys != keys) & (slot_keys != self._FREE))
        while len(pending):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != self._FREE)]
        return self._ranks[slots].reshape(left.shape)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
