"""Distribute rows evenly across shards with Maglev consistent hashing, so few move when a shard is added or removed.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim
their most preferred free slot in round-robin order. A row's key hashes to a slot, which maps to a shard.
The table depends only on the shards and is broadcast, so assigning a row takes constant time and no shuffle.
Rows never leave the JVM.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.llm.columns import long_array, unique_column_name

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21

ShardSpec = int | Mapping[int, int]


def assign_shards(
    df: DataFrame,
    key_columns: Sequence[str],
    shards: ShardSpec,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add each row's ``slot`` in the lookup table and the ``shard`` that owns it.

    ``shards`` is a shard count or a mapping from shard id to integer weight. ``table_size`` should be on
    the order of a hundred times the shard count and stay fixed when the shards change. Assignment depends
    only on the full values of ``key_columns``: rows with equal keys, including null keys and duplicate
    rows, go to the same shard. Use a high-cardinality key, such as an id, to avoid skew from a large source
    or group of duplicates. Existing columns with the two output names are overwritten; others are
    preserved. Empty input produces empty output.
    """
    slot_column = unique_column_name(df, "slot")
    shard_column = unique_column_name(df, "shard")
    shard_by_slot = long_array(build_lookup_table(shards, table_size))
    lookup_table = df.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(shard_by_slot).alias(slot_column, shard_column)
    )
    row_slot = F.pmod(F.xxhash64(*map(as_column, key_columns)), F.lit(table_size)).cast(
        "int"
    )
    joined = df.join(F.broadcast(lookup_table), row_slot == F.col(slot_column), "left")
    return joined.withColumns(
        {"slot": F.col(slot_column).cast("long"), "shard": F.col(shard_column)}
    ).drop(slot_column, shard_column)


def write_shards(
    df: DataFrame,
    path: str,
    key_columns: Sequence[str],
    shards: ShardSpec,
    table_size: int = TABLE_SIZE,
) -> None:
    """Write one Parquet partition ``shard=N`` per non-empty shard under ``path``, which must not already exist.

    Spark splits large shards across several tasks and files, and coalesces small shards into one task.
    """
    assign_shards(df, key_columns, shards, table_size).hint(
        "rebalance", "shard"
    ).write.partitionBy("shard").parquet(path)


def build_lookup_table(shards: ShardSpec, table_size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot.

    In each round a shard claims one slot per unit of weight, so unweighted shards differ by at most one slot.
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) < 1:
        raise ValueError("There must be a shard, and weights must be positive")
    if not sum(weights.values()) <= table_size <= MAX_TABLE_SIZE or not _is_prime(
        table_size
    ):
        raise ValueError(
            f"The table's size must be a prime between the shards' total weight and {MAX_TABLE_SIZE}"
        )
    preferences = {shard: _preferred_slots(shard, table_size) for shard in weights}
    round_robin_order = [
        shard for shard in sorted(weights) for _ in range(weights[shard])
    ]
    shard_by_slot: dict[int, int] = {}
    for shard in itertools.islice(itertools.cycle(round_robin_order), table_size):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(table_size)]


def _preferred_slots(shard: int, table_size: int) -> Iterator[int]:
    """Return all slots in the shard's preference order. The table size is prime, so any stride visits each slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % table_size
    stride = int.from_bytes(digest[8:16]) % (table_size - 1) + 1
    return ((offset + step * stride) % table_size for step in range(table_size))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
