"""Multiclass classification metrics for label and prediction columns of any type.

Rows with a null label or prediction are dropped. The classes are the distinct remaining values of both columns.
Each function first aggregates to a count per (label, prediction) pair, so large classes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column
from riskframe.runtime.workspace import materialize


def classification_report(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return one row per class ``code`` with its counts, ``precision``, ``recall`` and the overall ``accuracy``.

    ``predicted_as`` is the class's row of the confusion matrix, over all classes in ascending order. A ratio
    is null if its denominator is 0.
    """
    pair_counts = materialize(_cells(df, label, prediction))
    exploded = pair_counts.selectExpr(
        "*", "posexplode(array(label, prediction)) AS (side, code)"
    )
    classes = exploded.agg(F.sort_array(F.collect_set("code"))).scalar()
    per_class = exploded.groupBy("code").agg(
        F.expr(
            "map_from_entries(collect_list(IF(side = 0, struct(prediction, n), NULL))) AS counts"
        ),
        F.expr("sum(IF(side = 0, n, 0)) AS n_actual"),
        F.expr("sum(IF(side = 1, n, 0)) AS n_predicted"),
        F.expr("sum(IF(side = 0 AND label = prediction, n, 0)) AS n_correct"),
    )
    return per_class.withColumn("classes", classes).select(
        "code",
        F.expr(
            "transform(classes, other -> coalesce(counts[other], 0)) AS predicted_as"
        ),
        "n_actual",
        "n_predicted",
        "n_correct",
        F.try_divide("n_correct", "n_predicted").alias("precision"),
        F.try_divide("n_correct", "n_actual").alias("recall"),
        _accuracy_summary(pair_counts).select("accuracy").scalar().alias("accuracy"),
    )


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return the count ``n`` for every (``label``, ``prediction``) pair of classes, including zero counts."""
    report = classification_report(df, label, prediction)
    return report.withColumn(
        "classes", report.agg(F.sort_array(F.collect_list("code"))).scalar()
    ).selectExpr(
        "code AS label", "inline(arrays_zip(classes, predicted_as)) AS (prediction, n)"
    )


def accuracy(
    df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return a single row with ``n``, ``accuracy`` and ``majority_rate``, the majority-class baseline accuracy."""
    return _accuracy_summary(_cells(df, label, prediction))


def _cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    pairs = df.select(
        as_column(label).alias("label"), as_column(prediction).alias("prediction")
    )
    valid_pairs = pairs.filter("label IS NOT NULL AND prediction IS NOT NULL")
    return valid_pairs.groupBy("label", "prediction").agg(F.count("*").alias("n"))


def _accuracy_summary(pair_counts: DataFrame) -> DataFrame:
    n_correct = F.expr("sum(IF(label = prediction, n, 0)) AS hits")
    per_label = pair_counts.groupBy("label").agg(F.sum("n").alias("size"), n_correct)
    return per_label.selectExpr(
        "coalesce(sum(size), 0) AS n",
        "sum(hits) / sum(size) AS accuracy",
        "max(size) / sum(size) AS majority_rate",
    )
