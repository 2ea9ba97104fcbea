"""Measure distribution drift against a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numbers import is_finite
from riskframe.functions.scores import score_bin
from riskframe.operators.inspection import attach_column_names
from riskframe.operators.reshape import unpivot_numeric
from riskframe.operators.running import running_totals


def ks_distances(
    baseline_df: DataFrame, current_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic ``ks`` over each numeric column's finite values.

    Returns one row per ``input_name``, with each sample's count and mean. ``ks`` is null if either sample is empty.
    """
    long_df = unpivot_numeric(
        baseline_df, [F.lit(True).alias("is_baseline")], columns
    ).union(unpivot_numeric(current_df, [F.lit(False).alias("is_baseline")], columns))
    counts_df = (
        long_df.filter(is_finite("value"))
        .groupBy("place", "value")
        .agg(
            F.count_if("is_baseline").alias("old"),
            F.count_if(~F.col("is_baseline")).alias("new"),
        )
    )
    cdf_diff = "abs(try_divide(old_before + old, old_total) - try_divide(new_before + new, new_total))"
    stats_df = (
        running_totals(counts_df, ["place"], ["value"], ["old", "new"])
        .groupBy("place")
        .agg(
            F.sum("old").alias("n_baseline"),
            F.sum("new").alias("n_current"),
            F.expr("try_divide(sum(old * value), sum(old))").alias("mean_baseline"),
            F.expr("try_divide(sum(new * value), sum(new))").alias("mean_current"),
            F.expr(f"max({cdf_diff})").alias("ks"),
        )
    )
    return attach_column_names(stats_df, columns, "input_name").fillna(
        0, ["n_baseline", "n_current"]
    )


def population_stability(
    df: DataFrame,
    group_cols: Sequence[str],
    period_col: str,
    score_col: str,
    n_bins: int = 10,
    smoothing: float = 0.5,
) -> DataFrame:
    """Compute the population stability index ``psi`` of each period's scores against the group's first period.

    Scores in [0, 1] are assigned to equal-width bins, and ``smoothing`` is added to each count to avoid empty bins.
    Also returns each period's ``n`` and ``mean_score``.
    """
    n = F.count("*")
    proportions = [
        (F.count_if(F.col("_bin") == i) + smoothing) / (n + n_bins * smoothing)
        for i in range(n_bins)
    ]
    period_stats_df = (
        df.withColumn("_bin", score_bin(score_col, n_bins))
        .groupBy(*group_cols, period_col)
        .agg(
            n.alias("n"),
            F.avg(score_col).alias("mean_score"),
            F.array(*proportions).alias("shares"),
        )
        .withColumn(
            "baseline",
            F.first("shares").over(Window.partitionBy(*group_cols).orderBy(period_col)),
        )
    )
    psi_terms = (
        "zip_with(shares, baseline, (now, base) -> (now - base) * ln(now / base))"
    )
    psi = F.expr(f"aggregate({psi_terms}, 0D, (total, term) -> total + term)")
    return period_stats_df.select(
        *group_cols, period_col, "n", "mean_score", psi.alias("psi")
    )
