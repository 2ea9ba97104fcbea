"""Ranking metrics: gains tables and single-pass approximate ROC AUC."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.running import running_totals
from riskframe.operators.sketches import quantile_sketch


def gains_table(
    scored: DataFrame, by: Sequence[str], tie_break: str, tiers: int = 10
) -> DataFrame:
    """Split each group into equal-sized tiers by descending score and count the positives in each.

    ``tie_break`` is a unique column that orders equal scores. ``captured_share`` is the cumulative share of
    positives through each ``tier``, and ``lift`` is the tier's positive rate divided by the group's.
    """
    ranking_input = scored.select(
        *by,
        tie_break,
        (-F.col("score")).alias("negated"),
        (F.col("label") == 1).alias("is_positive"),
        F.lit(1).alias("rows"),
    )
    per_tier = (
        running_totals(ranking_input, by, ["negated", tie_break], ["rows"])
        .groupBy(
            *by,
            F.expr(f"int(1 + {tiers:d} * rows_before div rows_total)").alias("tier"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_positive").alias("n_positive"),
            (-F.max("negated")).alias("min_score"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy("tier")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("n_positive").over(group_window)
    return per_tier.withColumns(
        {
            "captured_share": F.try_divide(
                F.sum("n_positive").over(cumulative_window), total_positives
            ),
            "lift": F.try_divide(
                F.col("n_positive") / F.col("n"),
                total_positives / F.sum("n").over(group_window),
            ),
        }
    )


def approx_auc(
    scored: DataFrame, by: Sequence[str] = (), max_error: float = 0.002
) -> DataFrame:
    """Estimate the ROC ``auc`` to within ``max_error`` in one pass, along with exact ``n`` and ``n_positive``.

    Each class's scores are summarized in a rank-based quantile sketch, so the error bound holds even for
    skewed or tied scores. Only the sketches are shuffled. ``auc`` is null if either class is absent.
    """
    per_score = (
        quantile_sketch(scored, [*by, "label"], ["score"], max_error / 2)
        .groupBy(*by, "value")
        .agg(
            F.expr("sum(IF(label = 1, weight, 0)) AS pos"),
            F.expr("sum(IF(label = 0, weight, 0)) AS neg"),
        )
    )
    cumulative_positives = F.sum("pos").over(
        Window.partitionBy(*by).orderBy(F.desc("value"))
    )
    return (
        per_score.withColumn("tp", cumulative_positives)
        .groupBy(*by)
        .agg(
            F.expr("bigint(round(coalesce(sum(pos + neg), 0))) AS n"),
            F.expr("bigint(round(coalesce(sum(pos), 0))) AS n_positive"),
            F.expr(
                "round(try_divide(sum(neg * (tp - pos / 2)), sum(pos) * sum(neg)), 9) AS auc"
            ),
        )
    )
