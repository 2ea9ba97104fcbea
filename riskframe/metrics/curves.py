"""Exact metrics over every possible decision threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.running import running_totals

Z_95 = 1.96

# Placement values: the fraction of the opposite class ranked correctly against a row at this threshold. Ties count half.
_POSITIVE_PLACEMENT = "try_divide(negatives - fp + neg / 2, negatives)"
_NEGATIVE_PLACEMENT = "try_divide(tp - pos / 2, positives)"
_AUC = "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg))"
_IS_HIGHEST_THRESHOLD = "tp = pos AND fp = neg"


class ThresholdSweep:
    """Cumulative class counts at each distinct score, used to derive all curves and AUC metrics.

    The constructor runs one distributed sort of the distinct scores; the methods are lazy and reuse
    the result. A row is predicted positive if its score is at or above the threshold.
    """

    def __init__(self, scored: DataFrame, by: Sequence[str] = ()):
        self._by = list(by)
        per_score = scored.groupBy(*by, F.col("score").alias("threshold")).agg(
            F.expr("count_if(label = 1) AS pos"), F.expr("count_if(label = 0) AS neg")
        )
        self._counts = running_totals(
            per_score, by, ["threshold"], ["pos", "neg"]
        ).selectExpr(
            *by,
            "threshold",
            "pos",
            "neg",
            "pos_total - pos_before AS tp",
            "neg_total - neg_before AS fp",
            "pos_total AS positives",
            "neg_total AS negatives",
            "pos <=> pos_previous AND neg <=> neg_previous AS repeats_step",
        )

    def pr_curve(self) -> DataFrame:
        """Return ``tp``, ``fp``, ``precision`` and ``recall`` per ``threshold``.

        An endpoint with a null threshold, precision 1 and recall 0 represents predicting no positives.
        """
        return self._cutoffs(self._counts).selectExpr(
            *self._by,
            "threshold",
            "tp",
            "fp",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision",
            "IF(threshold IS NULL, 0D, try_divide(tp, positives)) AS recall",
        )

    def roc_curve(self, drop_intermediate: bool = True) -> DataFrame:
        """Return ``fpr`` and ``tpr`` per ``threshold``, plus the origin with a null threshold.

        ``drop_intermediate`` drops interior points whose incoming and outgoing count increments are equal.
        """
        counts = (
            self._counts.filter(f"NOT repeats_step OR {_IS_HIGHEST_THRESHOLD}")
            if drop_intermediate
            else self._counts
        )
        return self._cutoffs(counts).selectExpr(
            *self._by,
            "threshold",
            "IF(threshold IS NULL, 0D, try_divide(fp, negatives)) AS fpr",
            "IF(threshold IS NULL, 0D, try_divide(tp, positives)) AS tpr",
        )

    def separation(self) -> DataFrame:
        """Return ``n``, ``n_positive``, the ROC ``auc`` and the Kolmogorov-Smirnov statistic ``ks``.

        ``auc`` and ``ks`` are null if either class is absent.
        """
        ks = F.expr(
            "max(abs(try_divide(tp, positives) - try_divide(fp, negatives))) AS ks"
        )
        return self._counts.groupBy(*self._by).agg(*_count_and_auc_exprs(), ks)

    def auc_interval(self, z: float = Z_95, min_class_size: int = 30) -> DataFrame:
        """Return ``n``, ``auc``, its ``std_error`` and the confidence limits ``ci_low`` and ``ci_high``.

        The standard error is that of a stratified bootstrap. AUC is a two-sample U-statistic,
        so the bootstrap variance has a closed form (Hoeffding, 1948) and needs no resampling.
        The error and limits are null if either class is too small for a reliable normal approximation.
        """
        moments = self._counts.groupBy(*self._by).agg(
            *_count_and_auc_exprs(),
            F.expr("sum(neg) AS n_negative"),
            F.expr(
                f"try_divide(sum(pos * pow({_POSITIVE_PLACEMENT}, 2)), sum(pos)) AS positive_square"
            ),
            F.expr(
                f"try_divide(sum(neg * pow({_NEGATIVE_PLACEMENT}, 2)), sum(neg)) AS negative_square"
            ),
            F.expr(
                "try_divide(sum(double(pos) * neg), double(sum(pos)) * sum(neg)) AS tied"
            ),
        )
        variance = """try_divide((n_negative - 1) * (positive_square - auc * auc)
                                 + (n_positive - 1) * (negative_square - auc * auc)
                                 + auc - tied / 4 - auc * auc, double(n_positive) * n_negative)"""
        std_error = f"IF(least(n_positive, n_negative) >= {min_class_size:d}, sqrt(abs({variance})), NULL)"
        return moments.withColumn("std_error", F.expr(std_error)).selectExpr(
            *self._by,
            "n",
            "auc",
            "std_error",
            f"IF(std_error IS NULL, NULL, greatest(auc - {z!r}D * std_error, 0D)) AS ci_low",
            f"IF(std_error IS NULL, NULL, least(auc + {z!r}D * std_error, 1D)) AS ci_high",
        )

    def cheapest_cutoffs(self, miss_costs: Sequence[int]) -> DataFrame:
        """Return the ``threshold`` that minimizes ``cost = fp + miss_cost * fn`` for each ``miss_cost``.

        A null threshold predicts no positives. Ties go to the threshold with the fewest predicted positives.
        """
        min_cost_exprs = [
            F.expr(
                f"""min(struct(fp + {cost:d} * (positives - tp) AS cost, tp + fp AS n_flagged,
                                  {cost:d} AS miss_cost, threshold, fp, positives - tp AS fn))"""
            )
            for cost in miss_costs
        ]
        return (
            self._cutoffs(self._counts)
            .groupBy(*self._by)
            .agg(F.array_compact(F.array(*min_cost_exprs)).alias("choices"))
            .select(*self._by, F.inline("choices"))
            .select(*self._by, "miss_cost", "threshold", "fp", "fn", "cost")
        )

    def gridded_curves(self, steps: int = 200) -> DataFrame:
        """Downsample the ROC and PR curves to ``x = step / steps`` for plotting, for groups with both classes.

        For 'roc', ``y`` is the highest true positive rate at a false positive rate of at most ``x``.
        For 'pr', it is the highest precision at a recall of at least ``x``. Each ``y`` is exact,
        so the only error comes from the grid resolution.
        """
        # PR slots are numbered in reverse so that, on both curves, a cutoff applies to its own slot and all later ones.
        candidates = f"""inline(array(
            struct(true AS is_roc, ({steps:d} * fp + negatives - 1) div negatives AS slot, tp / positives AS y),
            struct(false AS is_roc, {steps:d} - {steps:d} * tp div positives AS slot,
                   coalesce(try_divide(tp, tp + fp), 1D) AS y)))"""
        max_per_slot = (
            self._cutoffs(self._counts.filter("positives > 0 AND negatives > 0"))
            .selectExpr(*self._by, candidates)
            .groupBy(*self._by, "is_roc", "slot")
            .agg(F.max("y").alias("y"))
        )
        window = Window.partitionBy(*self._by, "is_roc").orderBy("slot")
        spans = max_per_slot.withColumns(
            {
                "y": F.max("y").over(window),
                "next_slot": F.lead("slot", 1, steps + 1).over(window),
            }
        )
        step = f"IF(is_roc, slot, {steps:d} - slot)"
        return spans.withColumn(
            "slot", F.expr("explode(sequence(slot, next_slot - 1))")
        ).selectExpr(
            *self._by,
            "IF(is_roc, 'roc', 'pr') AS curve",
            f"int({step}) AS step",
            f"{step} / {steps:d} AS x",
            "y",
        )

    def _cutoffs(self, counts: DataFrame) -> DataFrame:
        """Return ``tp`` and ``fp`` per threshold, plus one null threshold per group that predicts no positives."""
        threshold_point = "struct(threshold, tp, fp)"
        origin = "struct(double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
        cutoffs = f"inline(IF({_IS_HIGHEST_THRESHOLD}, array({threshold_point}, {origin}), array({threshold_point})))"
        return counts.selectExpr(*self._by, "positives", "negatives", cutoffs)


def _count_and_auc_exprs() -> list[Column]:
    return [
        F.expr("coalesce(sum(pos + neg), 0) AS n"),
        F.expr("coalesce(sum(pos), 0) AS n_positive"),
        F.expr(f"{_AUC} AS auc"),
    ]
