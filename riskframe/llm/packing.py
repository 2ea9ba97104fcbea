"""Pack a corpus into training sequences of several context sizes, with minimal padding.

Documents are hash-partitioned into pools of a few megabytes, which also mixes the sources. A task tokenizes
and packs one pool at a time (see ``tiers``). The texts are shuffled once; token ids are never shuffled.
"""

import itertools
import math
import operator
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.llm.batches import (
    iter_chunk_slices,
    lengths_to_offsets,
    concat_ranges,
    get_row_sizes,
)
from riskframe.llm.columns import utf8_bytes
from riskframe.llm.tiers import balance_steps, pack_tiers
from riskframe.llm.tokenization import shared_encoder
from riskframe.runtime.shipping import distribute_library

_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "context_size",
    "step_id",
    "rank",
)
_CONTENT_SCHEMA = "doc_tokens long, ids_crc32 long, ids array<int>"
# Per-document overhead in a pool, in addition to the text size.
_ROW_BYTES = 64
_MAX_POOLS = 1 << 31
# Limits how much data one task sorts, and how much is recomputed when its executor is lost.
_TASK_BYTES = 512 << 20


@dataclass(frozen=True)
class PackingPlan:
    """Packing settings: the end-of-document token id, context sizes, ranks per training step and pool size.

    Each pool leaves one partially filled sequence and one incomplete step per tier, so larger pools waste less.
    """

    end_id: int
    tiers: Sequence[int] = (128, 512, 2048)
    ranks: int = 8
    pool_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not self.tiers or min(*self.tiers, self.ranks, self.pool_bytes) < 1:
            raise ValueError(
                "There must be a tier, and tiers, ranks and the pool size must be positive"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    plan: PackingPlan,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per packed document piece. Every token, including the trailing ``end_id``, is in exactly one piece.

    A piece has ``doc_id``, ``doc_tokens``, its ``start`` and ``length`` in the document, its token ``ids`` and
    their ``ids_crc32``. It is placed at ``offset`` in sequence ``sequence_id`` of size ``context_size``, which
    ``rank`` trains on in step ``step_id``. Sequence and step ids are unique but not consecutive. The result
    doesn't depend on row order or partitioning; ties between equal-length pieces are broken by id and text.

    A null or empty text produces only ``end_id``, and a long text spans multiple sequences. Every row is packed,
    including duplicates and rows with a null id. Other columns are ignored, regardless of their names. Empty
    input gives empty output.
    """
    spark = docs.sparkSession
    distribute_library(spark)
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts_df = docs.select(
        as_column(id_column).alias("doc_id"), utf8_bytes(text).alias("text")
    )
    n_bytes = (
        texts_df.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    n_pools = min(math.ceil(n_bytes / plan.pool_bytes), _MAX_POOLS)
    target_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_bytes / _TASK_BYTES),
    )
    # Assign pools round-robin to avoid skew. Hashing pool ids would give some tasks several times the work of others.
    n_partitions = max(min(n_pools, target_partitions), 2)
    schema = ", ".join(
        [
            texts_df.schema[:1].toDDL(),
            *(f"{name} long" for name in _PLACEMENT_COLUMNS),
            _CONTENT_SCHEMA,
        ]
    )
    return (
        texts_df.withColumn(
            "pool", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_pools)).cast("int")
        )
        .repartitionById(n_partitions, "pool")
        .sortWithinPartitions("pool", "doc_id", "text")
        .mapInArrow(partial(_pack_pools, tokenizer=tokenizer, plan=plan), schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its unpadded ``ids`` and the ``piece_lengths`` for its attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("step_id", "rank", "sequence_id", "context_size").agg(
        F.flatten(sorted_pieces["ids"]).alias("ids"),
        sorted_pieces["length"].alias("piece_lengths"),
    )


def _pack_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, plan: PackingPlan
) -> Iterator[pa.RecordBatch]:
    for pool_id, pool_batches in itertools.groupby(
        _split_batches_by_pool(batches), key=operator.itemgetter(0)
    ):
        sequence_ids = itertools.count(pool_id << 32)
        step_ids = itertools.count(pool_id << 32)
        for docs in _rebatch_by_size(
            (batch for _, batch in pool_batches), 2 * plan.pool_bytes
        ):
            tokens = shared_encoder(tokenizer.value).encode(docs["text"])
            yield _pack_batch(docs["doc_id"], tokens, plan, sequence_ids, step_ids)


def _split_batches_by_pool(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pool_ids, starts = np.unique(batch["pool"].to_numpy(), return_index=True)
        for pool_id, (start, end) in zip(
            pool_ids.tolist(), itertools.pairwise([*starts, len(batch)])
        ):
            yield pool_id, batch[start:end]


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one batch, or as several size-bounded batches if duplicate rows have made it too large."""
    pending = []
    for batch in batches:
        docs = pa.concat_batches([*pending, batch])
        *full_chunks, last_chunk = iter_chunk_slices(
            get_row_sizes(docs["text"]) + _ROW_BYTES, max_bytes
        )
        yield from (docs[chunk] for chunk in full_chunks)
        pending = [docs[last_chunk]]
    yield from pending


def _pack_batch(
    doc_ids: pa.Array,
    tokens: pa.Array,
    plan: PackingPlan,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    lengths = get_row_sizes(tokens) + 1
    placements = []
    for step in balance_steps(
        pack_tiers(lengths.tolist(), plan.tiers), max(plan.tiers), plan.ranks
    ):
        step_id = next(step_ids)
        for rank, window in (
            (rank, window) for rank, windows in enumerate(step) for window in windows
        ):
            sequence_id, offset = next(sequence_ids), 0
            for piece in window.pieces:
                placements.append(
                    (*piece, sequence_id, offset, window.size, step_id, rank)
                )
                offset += piece.length
    doc_indices, *column_values = np.array(placements, np.int64).T
    columns = dict(zip(_PLACEMENT_COLUMNS, column_values))

    terminated_ids = np.insert(
        tokens.flatten().to_numpy(), np.cumsum(lengths - 1), plan.end_id
    ).astype("<i4", copy=False)
    packed_ids = terminated_ids[
        concat_ranges(
            lengths_to_offsets(lengths)[doc_indices] + columns["start"],
            columns["length"],
        )
    ]
    piece_offsets = lengths_to_offsets(columns["length"])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "doc_tokens": lengths[doc_indices],
            "ids_crc32": [
                zlib.crc32(packed_ids[start:end])
                for start, end in itertools.pairwise(piece_offsets)
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, packed_ids),
        }
    )
