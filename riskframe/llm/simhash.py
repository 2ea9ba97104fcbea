"""Find near duplicates using SimHash fingerprints and multi-index hashing.

Similar texts have 64-bit fingerprints with a small Hamming distance. When split into segments, two such
fingerprints must be even closer in at least one segment. Each fingerprint is therefore indexed by its
segments, a small Hamming ball around each segment is probed, and candidates are verified on the full
distance. Fingerprints are deduplicated first, so a group of exact duplicates costs as much as one document.
"""

import itertools
import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.llm.batches import make_chunked_udf
from riskframe.llm.columns import long_array, row_key, unique_column_name, utf8_bytes
from riskframe.llm.components import connected_components
from riskframe.operators.joins import salted_left_join
from riskframe.runtime.workspace import materialize_step

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_MAX_HAMMING_BALL_SIZE = 100_000
_HASHES_PER_BLOCK = 50_000


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and no such pair is missed.
    Null, empty and blank texts have fingerprint 0 and are matched like any other. Texts are never truncated.
    Duplicate rows each produce an output row. Null ids sort last, so ``component_id`` is null only if every
    id in the group is null. Other columns are ignored regardless of name. Empty input produces empty output.
    """
    fingerprints = _materialize_fingerprints(docs, id_column, text, shingle_words)
    grouped = salted_left_join(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
        "key",
    )
    return grouped.select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by content hashes.
    """
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    groups = _find_group_representatives(
        _materialize_fingerprints(docs, id_column, text, shingle_words), max_distance
    )
    representative_keys = materialize_step(
        groups.select(F.col("first").alias(key_column)).distinct()
    )
    metadata_json = F.to_json(
        F.struct(*(as_column(name) for name in docs.columns if name != text))
    )
    # Spark reduces each key to one row before the shuffle. The join reuses that shuffle if its key needs no cast.
    deduplicated = (
        docs.withColumn(
            key_column,
            row_key(id_column, text).cast(
                representative_keys.schema[key_column].dataType
            ),
        )
        .withColumn(
            rank_column,
            F.row_number().over(
                Window.partitionBy(key_column).orderBy(F.xxhash64(metadata_json))
            ),
        )
        .filter(F.col(rank_column) == 1)
    )
    return deduplicated.join(representative_keys, key_column, "left_semi").drop(
        key_column, rank_column
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's signed 64-bit fingerprint: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a repeated shingle counts. A text with fewer than
    ``shingle_words`` words has one shingle, and a text without words has none.
    """
    tokens = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(tokens[offset:] for offset in range(min(shingle_words, len(tokens))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BLOCK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BLOCK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_segments: int = 2,
    skew_threshold: int = 512,
) -> DataFrame:
    """Return all pairs ``(a, b)`` of the distinct values in ``fingerprint`` that differ in at most ``max_distance`` bits.

    A pair may appear once per segment. Two 32-bit segments keep buckets small for billions of
    fingerprints. Buckets with more than ``skew_threshold`` entries aren't scanned. Instead, their probes
    enumerate flips of the other bits within the remaining distance and look up full fingerprints. Both
    paths do bounded work per probe and miss no pairs.
    """
    if max_distance < 0 or not 1 <= n_segments <= FINGERPRINT_BITS:
        raise ValueError(
            f"The distance can't be negative, and there must be 1 to {FINGERPRINT_BITS} segments"
        )
    segments = [
        range(
            FINGERPRINT_BITS * i // n_segments, FINGERPRINT_BITS * (i + 1) // n_segments
        )
        for i in range(n_segments)
    ]
    # Pigeonhole principle: if every segment differed by more than its radius, the total would exceed max_distance.
    radii = [
        (max_distance - i) // n_segments
        for i in range(min(n_segments, max_distance + 1))
    ]

    fingerprint = F.col("fingerprint")
    bucket_columns = ["segment", "value"]
    segment_values = F.array(
        *(fingerprint.bitwiseAND(_bit_mask(bits)) for bits in segments[: len(radii)])
    )
    segment_index = fingerprints.select(
        fingerprint, F.posexplode(segment_values).alias(*bucket_columns)
    )
    skewed_buckets = materialize_step(
        segment_index.groupBy(*bucket_columns)
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )

    flip_masks = F.array(
        *(_hamming_ball_masks(bits, radius) for bits, radius in zip(segments, radii))
    )
    probe_value = F.col("value").bitwiseXOR(F.col("flip"))
    # Hamming distance is symmetric, so only probe from the side with the greater segment value.
    probes = (
        segment_index.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        .filter(probe_value <= F.col("value"))
        .select(fingerprint.alias("a"), "segment", probe_value.alias("value"), "flip")
    )
    non_skewed_index = segment_index.join(
        skewed_buckets, bucket_columns, "left_anti"
    ).withColumnRenamed("fingerprint", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    scan_pairs = (
        probes.join(skewed_buckets, bucket_columns, "left_anti")
        .join(non_skewed_index, bucket_columns)
        .filter(
            (distance <= max_distance)
            & ((F.col("flip") != 0) | (F.col("b") < F.col("a")))
        )
    )

    other_bits = [
        [bit for bit in range(FINGERPRINT_BITS) if bit not in bits] for bits in segments
    ]
    remaining_masks = F.array(
        *(
            F.array(
                *(
                    _hamming_ball_masks(bits, max_distance - n_flips)
                    for n_flips in range(radius + 1)
                )
            )
            for bits, radius in zip(other_bits, radii)
        )
    )
    lookup_pairs = (
        probes.join(skewed_buckets, bucket_columns, "left_semi")
        .withColumn(
            "rest", F.explode(remaining_masks[F.col("segment")][F.bit_count("flip")])
        )
        .withColumn("b", F.col("a").bitwiseXOR(F.col("flip")).bitwiseXOR(F.col("rest")))
        .filter((F.col("flip") != 0) | (F.col("b") < F.col("a")))
        .select("a", "b")
        .join(fingerprints.select(fingerprint.alias("b")), "b", "left_semi")
    )
    return scan_pairs.select("a", "b").unionByName(lookup_pairs)


def _materialize_fingerprints(
    docs: DataFrame, id_column: str, text: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs one word at least")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(content, shingle_words) for content in texts.to_pylist()],
            pa.int64(),
        )

    fingerprint = make_chunked_udf(docs.sparkSession, compute_fingerprints, "long")(
        utf8_bytes(text)
    )
    return materialize_step(
        docs.select(
            row_key(id_column, text).alias("key"), fingerprint.alias("fingerprint")
        )
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to ``first``, the smallest row key in its connected component."""
    distinct_fingerprints = materialize_step(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        find_hamming_pairs(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    matched = materialize_step(distinct_fingerprints.join(components, "fingerprint"))
    representatives = matched.groupBy("component").agg(F.min("first").alias("first"))
    merged = salted_left_join(
        matched.drop("first"), representatives, "component", "fingerprint"
    ).drop("component")
    return distinct_fingerprints.join(matched, "fingerprint", "left_anti").unionByName(
        merged
    )


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return an array of all XOR masks that flip at most ``radius`` of the given bits."""
    if (
        sum(math.comb(len(bits), n_flips) for n_flips in range(radius + 1))
        > _MAX_HAMMING_BALL_SIZE
    ):
        raise ValueError("The distance is too large to search by enumerating bit flips")
    return long_array(
        _bit_mask(flipped_bits)
        for n_flips in range(radius + 1)
        for flipped_bits in itertools.combinations(bits, n_flips)
    )
