"""Exact running totals over groups of any size.

A window partitioned by group sorts each entire group in one task. This module instead uses sampling to
range-partition the rows into *slices* of roughly equal size, so a large group spans many slices
regardless of how tightly its values cluster. Each slice is summed independently, with an extra offset
row supplying the total of the preceding slices. Exact quantiles, ranks, curves and areas build on this.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.runtime.workspace import materialize

SLICE_COLUMN = "_slice"
_IS_DATA_COLUMN = "_is_data"


class RangeSlices:
    """A range-partitioned table: ``rows`` has a slice ID that is non-decreasing along ``by`` and ``order_by``.

    There are at most ``spark.sql.shuffle.partitions`` slices, and fewer for a small table. The rows are
    materialized because a recomputation might sample different partition boundaries.
    """

    def __init__(self, df: DataFrame, by: Sequence[str], order_by: Sequence[str]):
        self.rows = materialize(
            df.repartitionByRange(*by, *order_by).withColumn(
                SLICE_COLUMN, F.spark_partition_id()
            )
        )

    def gather(self, *dfs: DataFrame) -> DataFrame:
        """Union DataFrames that have a slice ID and assign each slice its own partition.

        Hash partitioning on the ID, as a window does, would leave some tasks idle and others with several slices.
        """
        union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        # Each slice was written as one file. With a single partition, Spark would run all later steps in one task.
        return union_df.repartitionById(
            max(len(self.rows.inputFiles()), 2), SLICE_COLUMN
        )


def running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute running totals of non-null ``weights`` within groups, sorted ascending by ``order_by``.

    ``by`` and ``order_by`` together must uniquely identify a row: aggregate ties first, or add an ID as a tiebreaker.
    Adds the slice ID and, for each weight ``w``:

    * ``w_before``, its sum over the group's preceding rows;
    * ``w_total``, its sum over the whole group;
    * ``w_previous``, its value in the previous row, null in the group's first row.

    Spark prunes any of these columns that aren't used.
    """
    if not by:
        # A constant key avoids Spark's unpartitioned window warning; that window only sees one row per slice.
        return running_totals(
            df.withColumn("_all", F.lit(0)), ["_all"], order_by, weights
        ).drop("_all")
    slices = RangeSlices(df, by, order_by)
    sliced_df = slices.rows
    union_df = slices.gather(
        sliced_df.withColumn(_IS_DATA_COLUMN, F.lit(True)),
        _slice_offset_rows(sliced_df, by, order_by, weights),
    )
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(
        _IS_DATA_COLUMN, *order_by
    )
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = []
    for weight in weights:
        running_cols += [
            F.sum(F.coalesce(f"_{weight}_opening", weight))
            .over(preceding_window)
            .alias(f"{weight}_before"),
            F.max(f"_{weight}_total").over(preceding_window).alias(f"{weight}_total"),
            F.lag(weight).over(slice_window).alias(f"{weight}_previous"),
        ]
    return (
        union_df.select(*sliced_df.columns, _IS_DATA_COLUMN, *running_cols)
        .filter(_IS_DATA_COLUMN)
        .drop(_IS_DATA_COLUMN)
    )


def _slice_offset_rows(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    weights: Sequence[str],
) -> DataFrame:
    """Build one offset row per group and slice that summarizes all preceding slices and sorts before the data."""
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    slice_totals_df = sliced_df.groupBy(*by, SLICE_COLUMN).agg(
        *(F.sum(weight).alias(f"_{weight}_sum") for weight in weights),
        *(F.max_by(weight, sort_key).alias(f"_{weight}_last") for weight in weights),
    )
    group_window = Window.partitionBy(*by).orderBy(SLICE_COLUMN)
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offset_cols = []
    for weight in weights:
        slice_sum = F.col(f"_{weight}_sum")
        offset_cols += [
            (F.sum(slice_sum).over(cumulative_window) - slice_sum).alias(
                f"_{weight}_opening"
            ),
            F.sum(slice_sum).over(full_window).alias(f"_{weight}_total"),
            F.lag(f"_{weight}_last").over(group_window).alias(weight),
        ]
    return slice_totals_df.select(
        *by, SLICE_COLUMN, F.lit(False).alias(_IS_DATA_COLUMN), *offset_cols
    )
