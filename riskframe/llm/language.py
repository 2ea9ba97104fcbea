"""Identify a text's language from the TF-IDF weights of its hashed character n-grams.

Document frequencies are computed over all labelled texts, on the executors. The classifier (see ``ftrl``)
is fitted on a bounded sample of them, and a fifth of that sample is held out for probability calibration.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column
from riskframe.llm.batches import (
    make_chunked_udf,
    iter_chunk_slices,
    to_code_points,
    decoded,
    get_row_sizes,
)
from riskframe.llm.columns import utf8_bytes, text_or_empty, with_struct_fields
from riskframe.llm.ftrl import (
    FtrlSettings,
    SparseVector,
    fit_ftrl,
    fit_temperature,
    softmax,
)
from riskframe.llm.sampling import SAMPLE_BYTES, sample_texts_per_label
from riskframe.runtime.shipping import distribute_library

UNDETERMINED = "und"
SAMPLE_ROWS = 3000
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Small enough to fit in the CPU cache, and for a row index and a feature index to pack into 32 bits.
_CHUNK_BYTES = 1 << 16
_CALIBRATION_STRIDE = 5
_SPACE = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier whose size is bounded by the feature and language counts, not the corpus size.

    ``weights`` has one row per language and one column per active feature. All other features map to the all-zero column 0.
    """

    languages: list[str]
    idf: np.ndarray
    column_of_feature: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return one row of uncalibrated scores for each UTF-8 text."""
        chunk_logits = [np.zeros((0, len(self.languages)))]
        for offsets, features, values in _iter_tf_idf(texts, self.idf):
            terms = self.weights.take(self.column_of_feature[features], axis=1) * values
            chunk_logits.append(np.add.reduceat(terms, offsets[:-1], axis=1).T)
        return np.concatenate(chunk_logits)

    def predict(self, texts: pa.Array, contains_letter: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, or ``und`` and 0 if it can't be classified."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            mask = contains_letter.to_numpy(zero_copy_only=False)
            probabilities = softmax(
                self.logits(texts.filter(contains_letter)) / self.temperature
            )
            predictions[mask], scores[mask] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = SAMPLE_ROWS,
    settings: FtrlSettings = FtrlSettings(),
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Train on the rows that have a label and at least one letter. If there are none, the model has no languages.

    The weights are fitted on at most ``sample_rows`` distinct, untruncated texts totalling at most ``sample_bytes``,
    split equally among the languages. The model doesn't depend on row order or partitioning.
    """
    distribute_library(docs.sparkSession)
    labelled_df = docs.select(
        text_or_empty(text).alias("text"),
        as_column(label).cast("string").alias("label"),
    )
    labelled_df = labelled_df.filter(F.col("label").isNotNull() & has_letter("text"))
    idf = _compute_idf(labelled_df)
    sample_df = sample_texts_per_label(labelled_df, sample_rows, sample_bytes).select(
        "label", utf8_bytes("text").alias("text")
    )
    sample = sample_df.toArrow().sort_by(
        [("label", "ascending"), ("text", "ascending")]
    )
    languages, classes = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    texts = sample["text"].combine_chunks()
    is_holdout = (
        np.arange(len(classes)) - np.searchsorted(classes, classes) + 1
    ) % _CALIBRATION_STRIDE == 0

    model = _fit_language_model(
        texts.filter(~is_holdout),
        classes[~is_holdout],
        languages.tolist(),
        idf,
        settings,
    )
    return replace(
        model,
        temperature=fit_temperature(
            model.logits(texts.filter(is_holdout)), classes[is_holdout]
        ),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and ``score``, its calibrated probability.

    Only the text column is used. A text that is null or has no letters gets ``und`` and 0, as does
    every text if the model has no languages. Ties go to the language that sorts first. There is no
    shuffle, and duplicate rows get identical predictions. Existing ``lang_pred`` and ``score`` columns are
    replaced, and all others are preserved. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = "struct<lang_pred: string, score: double>"
    predict_udf = make_chunked_udf(
        docs.sparkSession,
        lambda texts, mask: broadcast_model.value.predict(texts, mask),
        return_type,
    )
    return with_struct_fields(docs, predict_udf(utf8_bytes(text), has_letter(text)))


def has_letter(text: ColumnOrName) -> Column:
    """Return whether the text contains a letter in any script."""
    return text_or_empty(text).rlike(r"\p{L}")


def _fit_language_model(
    texts: pa.Array,
    classes: np.ndarray,
    languages: list[str],
    idf: np.ndarray,
    settings: FtrlSettings,
) -> LanguageModel:
    """Fit on the features present in the sample, and keep those with a nonzero weight after regularization."""
    chunks = list(_iter_tf_idf(texts, idf))
    is_seen = np.zeros(N_FEATURES, bool)
    for _, features, _ in chunks:
        is_seen[features] = True
    compact_index = np.cumsum(is_seen, dtype=np.int32) - 1
    examples = [
        SparseVector(compact_index[features[start:end]], values[start:end])
        for offsets, features, values in chunks
        for start, end in zip(offsets, offsets[1:])
    ]
    weights = fit_ftrl(examples, classes, (is_seen.sum(), len(languages)), settings)
    is_active = weights.any(axis=1)
    column_of_feature = np.zeros(N_FEATURES, np.int32)
    column_of_feature[np.flatnonzero(is_seen)[is_active]] = 1 + np.arange(
        is_active.sum()
    )
    return LanguageModel(
        languages,
        idf,
        column_of_feature,
        np.pad(weights[is_active], ((1, 0), (0, 0))).T.copy(),
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF. Each task counts into a fixed-size array, and at most one row per feature is collected."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the document count.
        counts = np.zeros(N_FEATURES + 1, np.int64)
        for batch in batches:
            counts[N_FEATURES] += len(batch)
            for _, features, _ in _iter_ngram_counts(batch["text"]):
                np.add.at(counts, features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_doc_frequencies, "feature long, n long"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(N_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (
        1 + np.log((1 + frequencies[N_FEATURES]) / (1 + frequencies[:N_FEATURES]))
    ).astype(np.float32)


def _iter_tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``_iter_ngram_counts``, but yield sublinear term frequencies times ``idf``, L2-normalized per text."""
    for offsets, features, counts in _iter_ngram_counts(texts):
        values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        yield offsets, features, values / np.repeat(norms, np.diff(offsets))


def _iter_ngram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram counts for each chunk of texts in CSR form: row offsets, feature indices and counts.

    Texts are lower-cased and padded with a space at both ends, and each run of ASCII non-letters collapses
    to one space. The padding guarantees at least one entry per text.
    """
    for chunk in iter_chunk_slices(get_row_sizes(texts), _CHUNK_BYTES):
        padded = [f" {text.lower()} " for text in decoded(texts[chunk])]
        code_points = to_code_points("".join(padded))
        row_prefixes = np.arange(len(padded) + 1, dtype=np.uint32) << FEATURE_BITS
        row_bits = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
        is_letter = (code_points - np.uint32(ord("a")) < 26) | (code_points > 127)
        keep_mask = np.concatenate(
            [[True], is_letter[1:] | is_letter[:-1] | (row_bits[1:] != row_bits[:-1])]
        )
        code_points = np.maximum(code_points * is_letter, _SPACE)[keep_mask]
        row_bits = row_bits[keep_mask]

        keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for char_offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + code_points[char_offset:]) * _HASH_MULTIPLIER
            start_row_bits = row_bits[: len(hashes)]
            keys.append(
                (start_row_bits | hashes >> (32 - FEATURE_BITS))[
                    start_row_bits == row_bits[char_offset:]
                ]
            )
        keys = np.concatenate(keys)
        keys.sort()
        run_starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        unique_keys = keys[run_starts]
        features = (unique_keys & (N_FEATURES - 1)).astype(np.intp)
        yield np.searchsorted(unique_keys, row_prefixes), features, np.diff(
            run_starts, append=len(keys)
        )
