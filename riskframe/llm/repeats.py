"""Exact substring deduplication: remove every passage that occurs more than once in a corpus, using suffix sorting.

A global suffix array would be many times the size of the corpus, so the suffixes are partitioned first:

1. Each suffix is bucketed by the anchor of its first window (see ``anchors``). Suffixes that share a
   whole window share a bucket. A bucket with a single run has no duplicates, so its text is not shuffled.
2. The remaining runs are shuffled with their text. Identical runs are counted and sent once, and skewed
   buckets are split using longer anchors until they are small enough.
3. Each task sorts its buckets' suffixes (see ``suffix_array``) and compares adjacent ones byte by byte.

Steps 1 and 3 emit the unique windows, and all others are removed. Hashes are used only for partitioning,
so a collision adds a little work but never changes the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskframe.llm.anchors import MAX_WINDOW, anchor_length, find_anchored_runs
from riskframe.llm.batches import (
    CHUNK_SIZE,
    make_chunked_udf,
    iter_chunk_slices,
    flatten_to_bytes,
    lengths_to_offsets,
    concat_ranges,
    get_row_sizes,
)
from riskframe.llm.columns import (
    row_key,
    unique_column_name,
    utf8_bytes,
    with_struct_fields,
)
from riskframe.llm.suffix_array import has_duplicate_substring
from riskframe.runtime.shipping import distribute_library
from riskframe.runtime.workspace import materialize_step, temporary_folder

MIN_BYTES = 200
MAX_BUCKET_RUNS = 1000

_SPLIT_FANOUT = 6
_RESULT_SCHEMA = (
    "struct<removed_spans: array<struct<start: long, end: long>>, kept: binary>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
    whole_characters: bool = False,
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Adds ``removed_spans`` (the maximal removed byte ranges, sorted and end-exclusive) and ``kept`` (the
    remaining bytes). All occurrences are removed, including the first. They may overlap or be in the same
    document, but never cross document boundaries. A span can split a multi-byte character;
    ``whole_characters`` widens it so that ``kept`` is valid UTF-8. ``max_bucket_runs`` only affects load balancing.

    Null, empty and short texts have no spans, and a null text yields an empty ``kept``. Texts are never
    truncated. Every row is a separate document, even if its id is null or duplicated, so duplicate rows
    match each other and the text is removed from each. Existing columns with the two output names are
    overwritten; others are preserved. Empty input produces empty output.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_WINDOW}")
    distribute_library(docs.sparkSession)
    texts = docs.select(
        row_key(id_column, text).alias("key"), utf8_bytes(text).alias("text")
    )
    with temporary_folder(docs.sparkSession) as temp_dir:
        unique_runs = materialize_step(
            _group_runs_by_document(
                _find_unique_runs(texts, min_bytes, max_bucket_runs, temp_dir)
            )
        )

    key_column = unique_column_name(docs, "key")
    runs_column = unique_column_name(docs, "runs")
    joined = docs.withColumn(key_column, row_key(id_column, text)).join(
        unique_runs.toDF(key_column, runs_column), key_column, "left"
    )
    remove_spans_udf = make_chunked_udf(
        docs.sparkSession,
        partial(
            _remove_duplicate_spans, window=min_bytes, whole_characters=whole_characters
        ),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(
        joined, remove_spans_udf(utf8_bytes(text), F.col(runs_column))
    ).drop(key_column, runs_column)


def _find_unique_runs(
    texts: DataFrame, window: int, max_bucket_runs: int, temp_dir: str
) -> DataFrame:
    """Return all runs of windows that occur exactly once, materializing intermediate results in ``temp_dir``."""
    singleton_runs = materialize_step(
        _group_runs_by_document(_find_singleton_bucket_runs(texts, window)), temp_dir
    )
    passages = texts.join(singleton_runs, "key", "left").mapInArrow(
        partial(_extract_passages, window=window),
        _schema_with_key(texts, "start long, anchor long, anchor_at long, text binary"),
    )
    unmatched_runs = (
        _split_skewed_buckets(
            passages.withColumn("copies", F.lit(1)), window, max_bucket_runs, temp_dir
        )
        .drop("anchor_at")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_unique_windows, window=window),
            _schema_with_key(texts, "run long"),
        )
    )
    return singleton_runs.select("key", F.explode("runs").alias("run")).unionByName(
        unmatched_runs
    )


def _find_singleton_bucket_runs(texts: DataFrame, window: int) -> DataFrame:
    runs = texts.mapInArrow(
        partial(_extract_runs, window=window),
        _schema_with_key(texts, "run long, anchor long"),
    )
    buckets = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), _first_row_key(texts), F.first("run").alias("run")
    )
    return buckets.filter(F.col("n") == 1)


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(F.sort_array(F.collect_list("run")).alias("runs"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages and sum their copies. The source key and offset matter only for single-copy passages."""
    aggregations = [
        F.sum("copies").alias("copies"),
        _first_row_key(passages),
        F.first("start").alias("start"),
    ]
    return passages.groupBy("anchor", "anchor_at", "text").agg(*aggregations)


def _split_skewed_buckets(
    passages: DataFrame, window: int, max_runs: int, temp_dir: str
) -> DataFrame:
    """Deduplicate passages and split buckets larger than ``max_runs`` by lengthening their anchors, up to a full window."""
    completed = []
    max_windows = window - anchor_length(window) + 1
    while True:
        passages = materialize_step(_deduplicate_passages(passages), temp_dir)
        bucket_sizes = passages.groupBy("anchor").count()
        skewed_buckets = materialize_step(
            bucket_sizes.filter(F.col("count") > max_runs).select("anchor"), temp_dir
        )
        if max_windows == 1 or skewed_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed, passages)
        completed.append(passages.join(skewed_buckets, "anchor", "left_anti"))
        max_windows = -(-max_windows // _SPLIT_FANOUT)
        passages = _lengthen_anchors(
            passages.join(skewed_buckets, "anchor", "left_semi"), window, max_windows
        )


def _lengthen_anchors(passages: DataFrame, window: int, max_windows: int) -> DataFrame:
    """Split runs into sub-runs of at most ``max_windows`` windows, by the anchor's offset within each window.

    The new anchor is the text common to all windows in that offset range. Identical windows have the
    same anchor offset, so they stay in the same bucket.
    """
    last_window = F.octet_length("text") - window
    distances = F.sequence(F.lit(0), F.col("anchor_at"), F.lit(max_windows))
    anchor_offset = F.col("anchor_at") - F.col("distance")
    first_start = F.greatest(anchor_offset - max_windows + 1, F.lit(0))
    last_start = F.least(anchor_offset, last_window)
    return (
        passages.withColumn("distance", F.explode(distances))
        .filter(first_start <= last_start)
        .select(
            "key",
            "copies",
            (F.col("start") + first_start).alias("start"),
            F.xxhash64(
                F.substring("text", anchor_offset + 1, window - max_windows + 1)
            ).alias("anchor"),
            (anchor_offset - first_start).alias("anchor_at"),
            F.substring(
                "text", first_start + 1, last_start - first_start + window
            ).alias("text"),
        )
    )


def _first_row_key(df: DataFrame) -> Column:
    """Return the key of a group's first row, aggregated field by field so that Spark can use hash aggregation."""
    fields = df.schema["key"].dataType.names
    return F.struct(
        *(F.first(F.col("key")[field]).alias(field) for field in fields)
    ).alias("key")


def _schema_with_key(texts: DataFrame, columns_ddl: str) -> StructType:
    return StructType(
        [texts.schema["key"], *StructType.fromDDL(columns_ddl)]
    ).toNullable()


def _extract_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in _iter_text_chunks(batches):
        runs = find_anchored_runs(*flatten_to_bytes(docs["text"]), window)
        packed = _pack_runs(runs.start, runs.n_windows)
        yield pa.record_batch(
            {"key": docs["key"].take(runs.string), "run": packed, "anchor": runs.anchor}
        )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs in non-singleton buckets, each with the text covered by its windows."""
    for docs in _iter_text_chunks(batches):
        data, offsets = flatten_to_bytes(docs["text"])
        rows, starts, ends = _find_duplicate_spans(
            docs["runs"], np.diff(offsets), window
        )
        content, offsets = _concat_byte_ranges(
            data, offsets[rows] + starts, offsets[rows] + ends
        ), lengths_to_offsets(ends - starts)
        runs = find_anchored_runs(np.frombuffer(content, np.uint8), offsets, window)
        run_starts, lengths = (
            offsets[runs.string] + runs.start,
            runs.n_windows + window - 1,
        )
        for chunk in iter_chunk_slices(lengths, CHUNK_SIZE):
            texts = [
                content[start : start + length]
                for start, length in zip(
                    run_starts[chunk].tolist(), lengths[chunk].tolist()
                )
            ]
            yield pa.record_batch(
                {
                    "key": docs["key"].take(rows[runs.string[chunk]]),
                    "start": starts[runs.string[chunk]] + runs.start[chunk],
                    "anchor": runs.anchor[chunk],
                    "anchor_at": runs.anchor_at[chunk],
                    "text": pa.array(texts, docs["text"].type),
                }
            )


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of unique windows. Input passages must be sorted by anchor."""
    for passages in _iter_bucket_aligned_chunks(batches):
        data, offsets = flatten_to_bytes(passages["text"])
        n_windows = np.diff(offsets) - window + 1
        starts = concat_ranges(offsets[:-1], n_windows)
        rows = np.repeat(np.arange(len(passages)), n_windows)
        is_unique = (
            ~has_duplicate_substring(data, starts, window)
            & (passages["copies"].to_numpy() == 1)[rows]
        )
        starts, rows = starts[is_unique], rows[is_unique]
        run_start_indices = np.flatnonzero(
            (np.diff(starts, prepend=-2) != 1) | (np.diff(rows, prepend=-1) != 0)
        )
        rows = rows[run_start_indices]
        lengths = np.diff(run_start_indices, append=len(starts))
        starts_in_doc = (
            starts[run_start_indices]
            - offsets[rows]
            + passages["start"].to_numpy()[rows]
        )
        yield pa.record_batch(
            {
                "key": passages["key"].take(rows),
                "run": _pack_runs(starts_in_doc, lengths),
            }
        )


def _remove_duplicate_spans(
    texts: pa.Array, unique_runs: pa.Array, window: int, whole_characters: bool
) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    rows, starts, ends = _find_duplicate_spans(unique_runs, np.diff(offsets), window)
    starts = starts + offsets[rows]
    ends = ends + offsets[rows]
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    is_span_start = (np.diff(rows, prepend=-1) != 0) | (starts > np.roll(ends, 1))
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    retained_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    retained_bytes = _concat_byte_ranges(
        data, np.append(0, ends), np.append(starts, len(data))
    )
    buffers = [None, pa.py_buffer(retained_offsets), pa.py_buffer(retained_bytes)]
    retained_texts = pa.Array.from_buffers(pa.large_binary(), len(texts), buffers).cast(
        texts.type
    )
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(span_offsets, spans), retained_texts],
        ["removed_spans", "kept"],
    )


def _concat_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> bytes:
    return b"".join(
        data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )


def _pack_runs(starts: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    """Pack each run's start and window count into one integer that sorts by start."""
    return starts << 32 | n_windows


def _find_duplicate_spans(
    runs: pa.Array, n_bytes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start byte and end byte of each range of windows missing from a row's sorted unique runs."""
    packed = runs.flatten().to_numpy()
    counts = runs.value_lengths().fill_null(0).to_numpy()
    run_starts = packed >> 32
    row_offsets = lengths_to_offsets(counts)
    starts = np.insert(run_starts + (packed & 0xFFFFFFFF), row_offsets[:-1], 0)
    stops = np.insert(run_starts, row_offsets[1:], n_bytes - window + 1)
    rows = np.repeat(np.arange(len(counts)), counts + 1)
    is_gap = starts < stops
    return rows[is_gap], starts[is_gap], stops[is_gap] + window - 1


def _iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(get_row_sizes(batch["text"]), CHUNK_SIZE)
    )


def _iter_bucket_aligned_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield chunks that end only where the anchor changes, so that no bucket is split."""
    pending = []
    for chunk in _iter_text_chunks(batches):
        anchors = chunk["anchor"].to_numpy()
        last_bucket_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_bucket_start or (
            pending and pending[-1]["anchor"][0].as_py() != anchors[0]
        ):
            yield pa.concat_batches([*pending, chunk[:last_bucket_start]])
            pending = []
        pending.append(chunk[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)
