"""Exact quantiles and box plots for groups too large for one task.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. These operators
instead count each value and look up the target ranks in the cumulative counts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.functions.numbers import is_finite
from riskframe.operators.running import SLICE_COLUMN, running_totals
from riskframe.operators.summaries import group_count
from riskframe.runtime.workspace import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
IQR_MULTIPLIER = 1.5


def quantile(value_col: str, probability: float) -> Column:
    """Build a quantile aggregate, interpolated linearly at zero-based rank ``probability * (n - 1)``.

    Expects per-value counts ``n`` accumulated by :func:`running_totals`.
    """
    rank = f"({probability!r}D * (n_total - 1))"

    def value_at(position: str) -> str:
        return f"max(IF({position} BETWEEN n_before AND n_before + n - 1, double({quoted(value_col)}), NULL))"

    low = value_at(f"floor{rank}")
    high = value_at(f"ceil{rank}")
    return F.expr(
        f"IF({low} = {high}, {low}, {low} + ({high} - {low}) * max({rank} - floor{rank}))"
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return, per group, the count ``n`` of finite values and one quantile column for each named probability."""
    return _aggregate_quantiles(
        _cumulative_value_counts(df, by, value_col), by, value_col, probabilities
    ).select(*by, "n", *probabilities)


def box_fences(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return each group's ``fence_low`` and ``fence_high``, ``iqr_multiplier`` times the IQR beyond Q1 and Q3."""
    quartiles_df = exact_quantiles(df.dropna(subset=list(by)), by, value_col, QUARTILES)
    return _with_fences(quartiles_df, iqr_multiplier).select(
        *by, "fence_low", "fence_high"
    )


def box_summary(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute box-plot statistics per group: ``n``, quartiles, whiskers and ``n_outliers``.

    A whisker ends at the most extreme value within its fence, but never inside the box.
    Null group keys and non-finite values are excluded.
    """
    cumulative_df = _cumulative_value_counts(df.dropna(subset=list(by)), by, value_col)
    # Replicate each group's statistics to all of its slices so that large groups don't skew the join below.
    box_stats_df = _with_fences(
        _aggregate_quantiles(cumulative_df, by, value_col, QUARTILES), iqr_multiplier
    ).withColumn(SLICE_COLUMN, F.explode(F.sequence("first_slice", "last_slice")))
    is_inlier = F.col(value_col).between(F.col("fence_low"), F.col("fence_high"))
    return (
        cumulative_df.select(
            *by, SLICE_COLUMN, value_col, F.col("n").alias("occurrences")
        )
        .join(box_stats_df, [*by, SLICE_COLUMN])
        .groupBy(*by, "n", *QUARTILES)
        .agg(
            F.least(F.min(F.when(is_inlier, F.col(value_col))), F.col("q1")).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col(value_col))), F.col("q3")).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("occurrences"))).alias(
                "n_outliers"
            ),
        )
    )


def filter_outside_fences(
    df: DataFrame, fences_df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    """Return rows whose finite value is strictly outside their group's fences, adding ``side`` and ``fence``."""
    is_low_outlier = F.col(value_col) < F.col("fence_low")
    return (
        df.filter(is_finite(value_col))
        .join(fences_df, list(by))
        .filter(is_low_outlier | (F.col(value_col) > F.col("fence_high")))
        .select(
            *df.columns,
            F.when(is_low_outlier, "low").otherwise("high").alias("side"),
            F.when(is_low_outlier, F.col("fence_low"))
            .otherwise(F.col("fence_high"))
            .alias("fence"),
        )
    )


def box_outliers(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    iqr_multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows that are outliers within their group under the IQR rule."""
    return filter_outside_fences(
        df, materialize(box_fences(df, by, value_col, iqr_multiplier)), by, value_col
    )


def _cumulative_value_counts(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    return running_totals(
        group_count(df.filter(is_finite(value_col)), [*by, value_col]),
        by,
        [value_col],
        ["n"],
    )


def _aggregate_quantiles(
    cumulative_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    return cumulative_df.groupBy(*by).agg(
        F.sum("n").alias("n"),
        *(
            quantile(value_col, probability).alias(name)
            for name, probability in probabilities.items()
        ),
        F.min(SLICE_COLUMN).alias("first_slice"),
        F.max(SLICE_COLUMN).alias("last_slice"),
    )


def _with_fences(quartiles_df: DataFrame, iqr_multiplier: float) -> DataFrame:
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    return quartiles_df.withColumns(
        {"fence_low": F.col("q1") - margin, "fence_high": F.col("q3") + margin}
    )
