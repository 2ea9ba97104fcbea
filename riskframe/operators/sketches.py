"""Single-pass approximations with documented error, for when a full sort is too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.operators.reshape import column_name

# Every task builds a sketch per group. Sharding avoids merging them all in a single task.
_SHARDS = 64
_TASKS_PER_SHARD = 256


def quantile_sketch(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], rank_error: float
) -> DataFrame:
    """Summarize each group's non-null, finite measures as a bounded number of weighted values.

    Returns ``by``, the measure's index in ``measures`` as ``place``, an observed ``value`` and the ``weight``
    of the rows it represents. The cumulative weight below, or up to, any number is within ``rank_error`` times
    the group size of the true count. Each group and measure yields at most ``64 / rank_error`` rows.
    """
    # Half of the error budget goes to the spacing of the values, and less than half to the sketch.
    num_points = math.ceil(1 / rank_error)
    midpoints = ",".join(
        repr((index + 0.5) / num_points) for index in range(num_points)
    )
    ranks_sql = f"CAST(split('{midpoints}', ',') AS ARRAY<DOUBLE>)"
    sketches_sql = ", ".join(
        f"struct(count({name}) AS n, percentile_approx(double({name}), {ranks_sql}, {3 * num_points}) AS values)"
        for name in map(quoted, measures)
    )
    shard = F.expr(f"spark_partition_id() div {_TASKS_PER_SHARD} % {_SHARDS}")
    return (
        df.withColumn("_shard", shard)
        .groupBy(*by, "_shard")
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(*by, F.posexplode("sketches").alias("place", "sketch"))
        .select(
            *by,
            "place",
            F.explode("sketch.values").alias("value"),
            (F.col("sketch.n") / num_points).alias("weight"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles, returning an observed ``amount`` for each group, ``measure`` and ``percent``.

    Its rank among the ``n`` values is off by at most ``rank_error * n + 1``. This bound is deterministic.
    """
    value_window = Window.partitionBy(*by, "place").orderBy("value")
    weighted_df = quantile_sketch(df, by, measures, rank_error).withColumns(
        {
            "reached": F.sum("weight").over(value_window),
            "size": F.sum("weight").over(
                value_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    percentile_exprs = [
        F.expr(
            f"struct({percent:d} AS percent, min(IF(reached / size >= {percent:d} / 100, value, NULL)) AS amount)"
        )
        for percent in percentiles
    ]
    return (
        weighted_df.groupBy(*by, "place")
        .agg(
            F.round(F.max("size")).cast("bigint").alias("n"),
            F.array(*percentile_exprs).alias("picks"),
        )
        .select(*by, column_name(measures).alias("measure"), "n", F.inline("picks"))
        .select(*by, "measure", "percent", "n", "amount")
    )


def approx_distinct_to_date(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    item_col: str,
    precision: int = 14,
) -> DataFrame:
    """Return exact ``n_rows`` and estimated ``n_distinct`` and ``n_distinct_to_date`` items per group and period.

    Each period gets a HyperLogLog sketch, and the cumulative count merges sketches instead of rescanning
    rows. The standard error is about ``2 ** (-precision / 2)``, or 0.8% by default.
    """
    sketches_df = df.groupBy(*by, period_col).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(item_col, precision).alias("sketch"),
    )
    cumulative_window = (
        Window.partitionBy(*by)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return sketches_df.select(
        *by,
        period_col,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("n_distinct"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "n_distinct_to_date"
        ),
    )
