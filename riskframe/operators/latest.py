"""Skew-resistant selection of the latest or top N rows per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` value for each key.

    Partial aggregation means each task shuffles only one row per key, so hot keys don't cause skew.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_newest")
    )
    return latest_df.select(*key_cols, "_newest.*").select(df.columns)


def pivot_latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    filters: Mapping[str, Column],
) -> DataFrame:
    """Return, per key, one struct column per filter with the ``value_cols`` of the latest matching row.

    The struct is null if no row matches. This deduplicates and pivots in a single shuffle.
    """
    row = F.struct(*order_by, *value_cols)
    return df.groupBy(*key_cols).agg(
        *(
            F.max(F.when(condition, row)).alias(name)
            for name, condition in filters.items()
        )
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    This only works up to ``spark.sql.optimizer.windowGroupLimitThreshold``; a larger ``n`` raises ``ValueError``.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold from {threshold} to at least {n}"
        )
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
