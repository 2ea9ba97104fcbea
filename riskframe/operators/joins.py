"""Salted joins for skewed keys and Bloom-filtered semi-joins for low match rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the number of replicated dimension rows at the square of this value.
_MAX_SALT_BUCKETS = 2000
# Caps the size of the broadcast filter. The false positive rate is about 1% with ten million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def salted_left_join(
    fact_df: DataFrame, dimension_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left-join ``fact_df`` to a ``dimension_df`` that is too large to broadcast, salting the hot keys.

    A key is hot if it has more rows than one task should process. Its fact rows are salted with a hash of
    ``spread_by``, a column that distinguishes them, and its dimension row is replicated to every salt bucket.
    One pass over the join key finds all hot keys; there can't be more of them than shuffle partitions.
    """
    num_buckets = min(
        int(fact_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )
    hot_keys = (
        fact_df.dropna(subset=[join_key])
        .freqItems([join_key], support=1 / num_buckets)
        .first()[0]
    )
    is_hot = F.col(join_key).isin(hot_keys)
    fact_salt = F.when(
        is_hot, F.pmod(F.xxhash64(spread_by), F.lit(num_buckets))
    ).otherwise(0)
    dimension_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_buckets - 1).otherwise(0))
    )
    return (
        fact_df.withColumn("_salt", fact_salt.cast("int"))
        .join(
            dimension_df.withColumn("_salt", dimension_salt),
            [join_key, "_salt"],
            "left",
        )
        .drop("_salt")
    )


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, which must have the same names and types in both.

    A plain semi-join would shuffle all rows once the keys are too large to broadcast. To avoid that, a
    size-bounded Bloom filter is broadcast to prefilter the rows before the exact join.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (32, 40, 48)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    may_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return df.join(F.broadcast(bloom_df), may_match, "left_semi").join(
        keys_df, keys_df.columns, "left_semi"
    )
