"""Evaluate external scoring models by comparing their logged scores with observed outcomes.

Unless a job states otherwise, every labelled score is included, even multiple scores for the same
account, and results are grouped by the model name exactly as logged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import accounts, schema, scores, tables
from riskframe.credit.tables import (
    read_raw_accounts,
    read_labelled_scores,
    read_valid_scores,
)
from riskframe.functions.numbers import is_finite
from riskframe.functions.scores import class_probability
from riskframe.metrics import confusion
from riskframe.metrics.calibration import calibration_bins, isotonic_calibration
from riskframe.metrics.curves import ThresholdSweep
from riskframe.metrics.ranking import approx_auc, gains_table
from riskframe.operators.joins import salted_left_join
from riskframe.operators.latest import (
    latest_per_key,
    pivot_latest_per_key,
    top_per_group,
)
from riskframe.sources.tables import read_table

SCORER = ("model_name",)
MISS_COSTS = (1, 5, 20)


def class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack each logged pair of probabilities into one column per class."""
    return read_table(spark, data_dir, tables.SCORES).select(
        "score_id",
        class_probability("probability", 0).alias("p_no_default"),
        class_probability("probability", 1).alias("p_default"),
    )


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, default probability and predicted class for each logged score."""
    scores_df = scores.with_score(read_table(spark, data_dir, tables.SCORES))
    return scores_df.select("score_id", *SCORER, "label", "score", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return confusion.confusion_cells(
        confusion.confusion_counts(read_labelled_scores(spark, data_dir), SCORER),
        SCORER,
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy alongside the majority-class baseline."""
    metrics_df = confusion.with_accuracy(
        confusion.confusion_counts(read_labelled_scores(spark, data_dir), SCORER)
    )
    return metrics_df.select(*SCORER, "n", "n_correct", "accuracy", "majority_rate")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve, with a point at every distinct score."""
    return _build_threshold_sweep(spark, data_dir).pr_curve()


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return _build_threshold_sweep(spark, data_dir).roc_curve()


def plottable_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each model's ROC and precision-recall curves onto a fixed 201-point grid."""
    return _build_threshold_sweep(spark, data_dir).gridded_curves()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    return (
        _build_threshold_sweep(spark, data_dir)
        .separation()
        .selectExpr(*SCORER, "n", "n_positive AS n_defaults", "auc")
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 in a single pass, accurate enough for model selection."""
    return approx_auc(read_labelled_scores(spark, data_dir), SCORER).withColumnRenamed(
        "n_positive", "n_defaults"
    )


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each model's ROC AUC, to avoid over-interpreting small differences.

    Uses only the latest score per model and account, since repeated scores aren't independent observations.
    """
    scores_df = read_labelled_scores(spark, data_dir).select(
        *SCORER, "id", *schema.SCORE_ORDER, "label", "score"
    )
    return ThresholdSweep(
        latest_per_key(scores_df, [*SCORER, "id"], schema.SCORE_ORDER), SCORER
    ).auc_interval()


def auc_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and KS statistic per model and branch, to show where a model underperforms.

    Scores with no matching account are grouped under a null ``branch_id``.
    """
    branches_df = read_raw_accounts(spark, data_dir).select("id", "branch_id")
    joined_df = salted_left_join(
        read_labelled_scores(spark, data_dir), branches_df, "id", spread_by="score_id"
    )
    return (
        ThresholdSweep(joined_df, [*SCORER, "branch_id"])
        .separation()
        .withColumnRenamed("n_positive", "n_defaults")
    )


def error_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fair lending metrics: flag, false positive and false negative rates per model and demographic segment."""
    dimensions = [*schema.DEMOGRAPHIC_COLUMNS, "age_group"]
    demographics_df = accounts.enrich_accounts(
        read_raw_accounts(spark, data_dir)
    ).select("id", *dimensions)
    # Pre-aggregate by account so that a frequently scored account doesn't become a hot join key.
    account_counts_df = confusion.confusion_counts(
        read_labelled_scores(spark, data_dir), [*SCORER, "id"]
    )
    counts_df = confusion.pool_counts(
        account_counts_df.join(demographics_df, "id"), [*SCORER, *dimensions]
    )
    labels = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(schema.UNKNOWN_LABEL))
        for name in dimensions
    }
    segments_df = counts_df.withColumns(labels).unpivot(
        [*SCORER, *confusion.CELLS], dimensions, "dimension", "segment"
    )
    group_columns = [*SCORER, "dimension", "segment"]
    return confusion.error_rates(
        confusion.pool_counts(segments_df, group_columns), group_columns
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each model's gains table of defaults captured per score decile, where decile 1 is the highest risk."""
    gains_df = gains_table(read_labelled_scores(spark, data_dir), SCORER, "score_id")
    return gains_df.withColumnsRenamed({"tier": "decile", "n_positive": "n_defaults"})


def cheapest_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum-cost threshold when a false negative costs 1, 5 or 20 times as much as a false positive."""
    return _build_threshold_sweep(spark, data_dir).cheapest_cutoffs(MISS_COSTS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed default rates across ten score bins."""
    return calibration_bins(
        read_labelled_scores(spark, data_dir), SCORER
    ).withColumnRenamed("positive_rate", "default_rate")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration for each model, mapping its scores to observed default rates."""
    return isotonic_calibration(read_labelled_scores(spark, data_dir), SCORER)


def scorer_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute champion/challenger swap sets and their default rates from each model's latest score per account."""
    model_filters = {
        name: F.col("model_name") == name
        for name in (scores.CHAMPION_MODEL, scores.CHALLENGER_MODEL)
    }
    scores_df = read_labelled_scores(spark, data_dir).filter(
        F.col("model_name").isin(*model_filters)
    )
    paired_df = pivot_latest_per_key(
        scores_df, ["id"], schema.SCORE_ORDER, ["label", "prediction"], model_filters
    ).dropna()
    defaulted = F.col(scores.CHAMPION_MODEL)["label"]
    return paired_df.groupBy(
        *(
            (F.col(name)["prediction"] == 1).alias(f"{name}_flag")
            for name in model_filters
        )
    ).agg(
        F.count("*").alias("n"),
        F.count_if(defaulted == 1).alias("n_defaults"),
        F.avg(defaulted).alias("default_rate"),
    )


def riskiest_accounts_by_branch(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Return the top ``n`` accounts per branch by balance at risk, for outreach before they default.

    Balance at risk is the champion model's latest score multiplied by the September balance.
    """
    champion_df = read_valid_scores(spark, data_dir).filter(
        F.col("model_name") == scores.CHAMPION_MODEL
    )
    latest_df = latest_per_key(
        champion_df.select("id", *schema.SCORE_ORDER, "score"),
        ["id"],
        schema.SCORE_ORDER,
    )
    balances_df = (
        read_raw_accounts(spark, data_dir)
        .select("id", "branch_id", F.col("bill_amt_sep").alias("balance"))
        .filter(
            F.col("branch_id").isNotNull()
            & (F.col("balance") > 0)
            & is_finite("balance")
        )
    )
    exposure_df = balances_df.join(latest_df, "id").withColumn(
        "at_risk", F.col("score") * F.col("balance")
    )
    top_accounts_df = top_per_group(
        exposure_df, ["branch_id"], [F.desc("at_risk"), F.asc("id")], n
    )
    return top_accounts_df.select(
        "branch_id", "place", "id", "score", "balance", "at_risk"
    )


def _build_threshold_sweep(spark: SparkSession, data_dir: str) -> ThresholdSweep:
    return ThresholdSweep(read_labelled_scores(spark, data_dir), SCORER)
