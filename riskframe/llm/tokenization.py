"""Locate tokenizer files and encode texts with a ``tokenizers`` model, caching the token ids of common words."""

import functools
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskframe.llm.batches import iter_chunk_slices, decoded, get_row_sizes

_ID_LISTS = pa.list_(pa.int32())
_MEMORY_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 16
_MARK = " \x01 "
# Synthetic text used to detect whether a tokenizer is whitespace-sensitive.
_PROBE = " The  cat's\tHAT,\n\nand 12 34 é́ ΑΣ 字 字 - ! ?\r\n\x0b\x0cend "


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass the folder of the tokenizer files, or name it in TOKENIZER_DIR"
        )
    return str(Path(directory, name))


class TextEncoder:
    """Encodes texts as token ids, without special tokens or truncation.

    Tokenizers that discard whitespace encode each word independently, and a small set of words makes up
    most of a corpus. For these tokenizers, token ids are stored per word in a size-limited cache.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], _ID_LISTS)
        probe = pa.array([_PROBE], pa.binary())
        self._is_wordwise = self._encode_by_word(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each UTF-8 text."""
        return (
            self._encode_by_word(texts)
            if self._is_wordwise
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        # Encode one text per call to limit the task to one core. encode_batch_fast skips offset tracking.
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in decoded(texts)
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings], _ID_LISTS
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.flatten()
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding cache misses. Frequent words appear early, so nothing is evicted."""
        # Hash the requested words rather than the much larger set of cached words.
        query_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[query_indices[query_indices >= 0]] = np.flatnonzero(
            query_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = (
            self._encode_words(new_words[chunk])
            for chunk in iter_chunk_slices(get_row_sizes(new_words), _BYTES_PER_CALL)
        )
        word_ids = pa.concat_arrays([self._word_ids, *new_ids])
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _MEMORY_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited text, falling back to one call per word if the delimiter is ambiguous."""
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _MARK.encode()
        )
        delimiter_ids, ids = self._encode_whole(
            pa.array([_MARK, joined[0].as_py() + _MARK.encode()], pa.binary())
        )
        is_delimiter = np.isin(ids.values, delimiter_ids.values)
        if len(delimiter_ids) != 1 or is_delimiter.sum() != len(words):
            return self._encode_whole(words)
        end_offsets = np.flatnonzero(is_delimiter) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), ids.values.filter(~is_delimiter)
        )


@functools.lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder for a tokenizer's JSON definition, so successive tasks reuse its word cache."""
    return TextEncoder(definition)
