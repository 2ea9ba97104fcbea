"""Explain fitted models through coefficients, decision rules and feature importance."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import as_column, quoted
from riskframe.functions.numbers import row_sum
from riskframe.metrics.ranking import approx_auc
from riskframe.operators.splits import SEED
from riskframe.runtime.files import join_path
from riskframe.runtime.workspace import create_scratch_dir, create_local_df

PERMUTATIONS = 5

_ROWS_PER_CYCLE = 10_000


def coefficient_table(
    spark: SparkSession, model: LogisticRegressionModel, columns: Sequence[str]
) -> DataFrame:
    """Return each ``term``'s ``coefficient``, in log odds per original unit, and its ``odds_ratio``."""
    rows = [
        ("intercept", model.intercept),
        *zip(columns, model.coefficients.toArray(), strict=True),
    ]
    return create_local_df(spark, rows, "term string, coefficient double").withColumn(
        "odds_ratio", F.exp("coefficient")
    )


def rank_reason_contributions(
    df: DataFrame,
    keep_columns: Sequence[str],
    weights: Mapping[str, float],
    means: Mapping[str, float],
    reasons: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute the ``contribution`` of each ``reason`` (a feature group) to each row's linear model score.

    Contributions are relative to the score at the feature means. ``place`` is the 1-based rank by descending
    contribution, with ties following the order of ``reasons``. Sorting within each row avoids a shuffle.
    """
    entries = [
        F.struct(
            row_sum(
                (as_column(name) - means[name]) * weights[name] for name in features
            ).alias("contribution"),
            F.lit(-index).alias("precedence"),
            F.lit(reason).alias("reason"),
        )
        for index, (reason, features) in enumerate(reasons.items())
    ]
    ranked = df.select(
        *keep_columns,
        F.posexplode(F.sort_array(F.array(*entries), asc=False)).alias(
            "_index", "_entry"
        ),
    )
    return ranked.select(
        *keep_columns,
        "_entry.reason",
        "_entry.contribution",
        (F.col("_index") + 1).alias("place"),
    )


def extract_tree_rules(
    spark: SparkSession, model: DecisionTreeRegressionModel, columns: Sequence[str]
) -> tuple[list[str], Column]:
    """Return a readable SQL predicate per leaf, left to right, and a column giving each row's leaf index."""
    # PySpark only exposes a tree's nodes through the saved model.
    model_path = join_path(create_scratch_dir(spark), "tree")
    model.save(model_path)
    nodes = {
        node.id: node
        for node in spark.read.parquet(join_path(model_path, "data")).collect()
    }
    rules = []

    def build_leaf_index_sql(node_id: int, conditions: list[str]) -> str:
        node = nodes[node_id]
        if node.leftChild < 0:
            rules.append(" AND ".join(conditions) or "TRUE")
            return str(len(rules) - 1)
        name = columns[node.split.featureIndex]
        threshold = np.format_float_positional(
            node.split.leftCategoriesOrThreshold[0], trim="-"
        )
        left = build_leaf_index_sql(
            node.leftChild, [*conditions, f"{name} <= {threshold}"]
        )
        right = build_leaf_index_sql(
            node.rightChild, [*conditions, f"{name} > {threshold}"]
        )
        return f"IF({quoted(name)} <= {threshold}D, {left}, {right})"

    leaf_index = F.expr(build_leaf_index_sql(0, []))
    return rules, leaf_index


def permutation_importance(
    model: LogisticRegressionModel,
    labelled: DataFrame,
    key: str,
    columns: Sequence[str],
    permutations: int = PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in ROC AUC when each feature is permuted across the ``n`` rows, without refitting.

    Returns ``input_name``, ``n``, ``base_auc`` and ``auc_drop``; AUC values are accurate to 0.002.
    Rows are hashed into random cycles of bounded length and each takes the next row's value, so all rows are
    equally likely to supply the replacement. The model is linear, so a single shuffle covers every feature.
    Scores are pooled across ``permutations``; more permutations cost more but reduce variance.
    """
    if permutations < 1:
        raise ValueError("At least one permutation is needed")
    n = labelled.count()
    weights = model.coefficients.toArray().tolist()
    contributions = ", ".join(
        f"{weight!r}D * {quoted(name)}"
        for name, weight in zip(columns, weights, strict=True)
    )
    replicated = labelled.selectExpr(
        key,
        "label",
        f"array({contributions}) AS own",
        f"explode(sequence(1, {permutations})) AS permutation",
    ).withColumn("lot", F.xxhash64(F.lit(seed), "permutation", key))
    cycle_window = Window.partitionBy(
        "permutation", F.pmod("lot", F.lit(n // _ROWS_PER_CYCLE + 1))
    ).orderBy("lot", key)
    feature_indices = range(len(columns))
    paired = replicated.withColumns(
        {
            "donor": F.coalesce(
                F.lead("own").over(cycle_window), F.first("own").over(cycle_window)
            ),
            "margin": F.expr(" + ".join(f"own[{index}]" for index in feature_indices)),
        }
    )
    permuted_margins = ", ".join(
        f"margin + (donor[{index}] - own[{index}])" for index in feature_indices
    )
    scored = paired.selectExpr(
        "label", f"posexplode(array({permuted_margins}, margin)) AS (variant, score)"
    )
    aucs = dict(approx_auc(scored, ["variant"]).select("variant", "auc").collect())
    base_auc = aucs.get(len(columns))
    rows = [
        (name, n, base_auc, None if base_auc is None else base_auc - aucs[index])
        for index, name in enumerate(columns)
    ]
    return create_local_df(
        labelled.sparkSession,
        rows,
        "input_name string, n bigint, base_auc double, auc_drop double",
    )
