"""Measures of association between feature columns and a binary label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.functions.numbers import chi_square_p_value
from riskframe.operators.inspection import attach_column_names
from riskframe.operators.reshape import column_name, unpivot_numeric
from riskframe.operators.running import running_totals


def independence_tests(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Run Pearson's chi-square test of each categorical column against the label in a single scan.

    Returns one row per ``field_name`` with ``n``, ``chi_square``, ``dof``, ``cramers_v`` and ``p_value``.
    A constant column or label gives zero degrees of freedom and a p-value of 1.
    """
    categories_sql = ", ".join(f"string({quoted(name)})" for name in columns)
    contingency_df = (
        df.select(
            label_col,
            F.expr(f"posexplode(array({categories_sql})) AS (place, category)"),
        )
        .groupBy("place", "category")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
        )
    )
    feature_window = Window.partitionBy("place")
    positive_rate = F.sum("positives").over(feature_window) / F.sum("size").over(
        feature_window
    )
    # With a binary label, a category's two contingency cells reduce to this single term, even if one is empty.
    chi_square_term = (
        "try_divide(pow(positives - size * rate, 2), size * rate * (1 - rate))"
    )
    stats_df = (
        contingency_df.withColumn("rate", positive_rate)
        .groupBy("place")
        .agg(
            F.sum("size").alias("n"),
            F.expr(f"sum({chi_square_term})").alias("statistic"),
            F.expr("int(IF(sum(positives) IN (0, sum(size)), 0, count(*) - 1))").alias(
                "dof"
            ),
        )
        .selectExpr("place", "n", "IF(dof > 0, statistic, 0D) AS chi_square", "dof")
    )
    return (
        attach_column_names(stats_df, columns, "field_name")
        .fillna(0)
        .withColumn("cramers_v", F.sqrt(F.try_divide("chi_square", "n")))
        .withColumn("p_value", chi_square_p_value("chi_square", "dof"))
    )


def information_value(
    df: DataFrame,
    columns: Sequence[str],
    label_col: str,
    n_bins: int = 10,
    smoothing: float = 0.5,
) -> DataFrame:
    """Compute the weight of evidence per equal-frequency bin and the information value per numeric column.

    Bins are cut at exact ranks and tied values share a bin, so some bins may be absent.
    ``smoothing`` is added to both class counts of a bin to keep ``woe`` finite. Positive ``woe``
    means a below-average positive rate.
    """
    counts_df = (
        unpivot_numeric(df, [label_col], columns)
        .groupBy("place", "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(label_col) == 1).alias("positives"),
        )
    )
    binned_df = (
        running_totals(counts_df, ["place"], ["value"], ["n"])
        .groupBy(
            "place", F.expr(f"int({n_bins:d} * n_before div n_total)").alias("bin")
        )
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("n").alias("n"),
            F.sum("positives").alias("n_positive"),
        )
    )
    feature_window = Window.partitionBy("place")
    positives = F.col("n_positive") + smoothing
    negatives = F.col("n") - F.col("n_positive") + smoothing
    proportions_df = binned_df.withColumns(
        {
            "of_positives": positives / F.sum(positives).over(feature_window),
            "of_negatives": negatives / F.sum(negatives).over(feature_window),
        }
    )
    return proportions_df.withColumn(
        "woe", F.expr("ln(of_negatives / of_positives)")
    ).select(
        column_name(columns).alias("input_name"),
        "bin",
        "low",
        "high",
        "n",
        "n_positive",
        "woe",
        F.expr("sum((of_negatives - of_positives) * woe)")
        .over(feature_window)
        .alias("information_value"),
    )
