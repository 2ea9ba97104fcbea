"""Deterministic train/test splits and cross-validation fold assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.functions.numbers import stable_hash

TRAIN_SHARE = 0.8
SEED = 123
FOLDS = 3
_LOTS = 10_000
_COPIES_PER_BLOCK = 100_000


def with_split(
    df: DataFrame,
    key: str,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    num_folds: int = FOLDS,
) -> DataFrame:
    """Add ``side`` ('train' or 'test') and, for training rows, a zero-based ``fold``.

    Both depend only on the row's key. ``randomSplit`` depends on the partitioning, so with it a
    lost executor or a new file layout could move rows between the training and test sets.
    A null key fails the job; use :func:`with_keyless_split` for tables that have no key.
    """
    validated_key = F.coalesce(
        as_column(key).cast("string"),
        F.raise_error(f"Can't split by {key}: it is null in some row"),
    )
    fold = (stable_hash(validated_key, f"fold:{seed}") % num_folds).cast("int")
    split_df = df.withColumn(
        "side", _assign_split(stable_hash(validated_key, str(seed)), train_share)
    )
    return split_df.withColumn("fold", F.when(F.col("side") == "train", fold))


def train_test_split(
    df: DataFrame,
    key: str,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    num_folds: int = FOLDS,
) -> tuple[DataFrame, DataFrame]:
    """Return the training set, including ``fold``, and the test set, as assigned by :func:`with_split`."""
    split_df = with_split(df, key, train_share, seed, num_folds)
    return split_df.filter("side = 'train'").drop("side"), split_df.filter(
        "side = 'test'"
    ).drop("side", "fold")


def with_keyless_split(
    df: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``side`` to a table without a key, independently of row order and storage layout.

    Duplicate rows are counted and numbered, and each copy is assigned by a hash of its values and its index.
    Heavily duplicated rows are expanded in blocks across many tasks. Supports all column types except maps.
    """
    value_cols = [f"value_{index}" for index in range(len(df.columns))]
    # Grouping normalizes -0.0 to 0.0, so cast floating-point columns to strings, which round-trip exactly.
    float_types = {
        name: dtype
        for name, (_, dtype) in zip(value_cols, df.dtypes)
        if dtype in ("float", "double")
    }
    encoded_df = df.toDF(*value_cols).withColumns(
        {name: F.col(name).cast("string") for name in float_types}
    )
    counts_df = encoded_df.groupBy(value_cols).agg(F.count("*").alias("copies"))
    overflow_blocks_df = (
        counts_df.filter(F.col("copies") > _COPIES_PER_BLOCK)
        .withColumn(
            "first",
            F.expr(
                f"explode(sequence({_COPIES_PER_BLOCK}L, copies - 1, {_COPIES_PER_BLOCK}L))"
            ),
        )
        .repartition(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *value_cols,
            "first",
        )
    )
    blocks_df = counts_df.withColumn("first", F.lit(0).cast("long")).union(
        overflow_blocks_df
    )
    block_end = F.least(F.col("first") + _COPIES_PER_BLOCK, "copies") - 1
    exploded_df = blocks_df.withColumn(
        "copy", F.explode(F.sequence("first", block_end))
    )
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(seed), *value_cols, *(F.isnull(name) for name in value_cols), "copy"
    )
    decoded_cols = [
        F.col(name).cast(float_types[name]) if name in float_types else F.col(name)
        for name in value_cols
    ]
    output_cols = [
        column.alias(name)
        for column, name in zip(decoded_cols, df.columns)
        if name != "side"
    ]
    return exploded_df.select(
        *output_cols, _assign_split(row_hash, train_share).alias("side")
    )


def _assign_split(row_hash: Column, train_share: float) -> Column:
    if not 0 < train_share < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_share}"
        )
    return F.when(
        F.pmod(row_hash, F.lit(_LOTS)) < round(train_share * _LOTS), "train"
    ).otherwise("test")
