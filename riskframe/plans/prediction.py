"""Training, evaluation, explanation and scoring jobs for the logistic default model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit.default_model import (
    DefaultModel,
    Experiment,
    evaluate,
    score_test_set,
    load_or_train_model,
)
from riskframe.credit.schema import INPUT_COLUMNS, TOTAL_COLUMNS
from riskframe.credit.tables import REQUESTS, read_model_accounts, read_raw_accounts
from riskframe.metrics.curves import ThresholdSweep
from riskframe.models.explain import coefficient_table, permutation_importance
from riskframe.models.families import logistic_regression
from riskframe.models.training import (
    fit_classifier,
    build_model_pipeline,
    require_both_classes,
    score_rows,
)
from riskframe.operators.cleaning import require_columns
from riskframe.operators.splits import train_test_split
from riskframe.sources.tables import read_table
from riskframe.sources.versions import job_outputs


def train_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate and fit the default model on 80% of the accounts, and score the other 20%.

    Writes the ``model`` and its ``cross_validation`` results.
    """
    outputs = job_outputs(spark, output_dir, "train_default_model")
    experiment = Experiment(read_model_accounts(spark, data_dir), "id")
    cv_results, model = experiment.validate_and_fit()
    outputs["cross_validation"].write(cv_results.to_table(spark))
    outputs["model"].publish(model.save)
    return score_test_set(model, experiment.test, "id")


def evaluate_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the default model and report its confusion counts, accuracy and ROC AUC on the test set.

    Writes ``test_scores`` and the ``confusion_matrix``, ``pr_curve`` and ``roc_curve`` derived from them.
    """
    outputs = job_outputs(spark, output_dir, "evaluate_default_model")
    experiment = Experiment(read_model_accounts(spark, data_dir), "id")
    test_scores = outputs["test_scores"].write(
        score_test_set(experiment.fit(), experiment.test, "id")
    )
    return evaluate(test_scores, outputs).select(
        (experiment.n_rows - F.col("n_test")).alias("n_train"), "*"
    )


def default_model_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ROC and precision-recall curves of the saved ``model`` on the test set, ready to plot."""
    model = _load_or_train_model(spark, data_dir, output_dir, "default_model_curves")
    _, test = train_test_split(read_model_accounts(spark, data_dir), "id")
    return ThresholdSweep(
        score_test_set(model, test, "id").withColumnRenamed("probability", "score")
    ).gridded_curves()


def cross_validate_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the default model's ROC AUC on each of the three folds of the training set."""
    return (
        Experiment(read_model_accounts(spark, data_dir), "id")
        .validate()
        .to_table(spark)
    )


def score_new_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score incoming requests with the saved ``model`` and deduplicate by ``request_id``.

    The model is trained first if missing. Requests whose inputs fail the cleaning rules are marked as not scorable.
    """
    requests = read_table(spark, data_dir, REQUESTS)
    require_columns(requests, INPUT_COLUMNS)
    model = _load_or_train_model(spark, data_dir, output_dir, "score_new_accounts")
    return model.score(requests, ["request_id"]).dropDuplicates(["request_id"])


def score_all_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the margin, probability and predicted class of every existing account, using the saved ``model``."""
    return _load_or_train_model(
        spark, data_dir, output_dir, "score_all_accounts"
    ).score(read_raw_accounts(spark, data_dir), ["id"])


def assemble_and_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the age band indexer, feature assembler and classifier as one pipeline, and score the test set.

    Unlike in :func:`train_default_model`, the age band indices are also learned from training rows only.
    """
    train, test = train_test_split(read_model_accounts(spark, data_dir), "id")
    require_both_classes(train)
    model = build_model_pipeline([*INPUT_COLUMNS, *TOTAL_COLUMNS], ["age_group"]).fit(
        train
    )
    return score_rows(model, test, ["id", "label"]).withColumnRenamed(
        "score", "probability"
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model on all model-eligible accounts and report its coefficients and odds ratios.

    The six-month totals are excluded: as sums of other inputs, they would introduce perfect multicollinearity.
    """
    model = fit_classifier(
        logistic_regression(), read_model_accounts(spark, data_dir), INPUT_COLUMNS
    )
    return coefficient_table(spark, model, INPUT_COLUMNS)


def input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance for a logistic model: the drop in test ROC AUC when each input is permuted."""
    train, test = train_test_split(read_model_accounts(spark, data_dir), "id")
    model = fit_classifier(logistic_regression(), train, INPUT_COLUMNS)
    return permutation_importance(model, test, "id", INPUT_COLUMNS).withColumnRenamed(
        "n", "n_test"
    )


def _load_or_train_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, job: str
) -> DefaultModel:
    return load_or_train_model(
        job_outputs(spark, output_dir, job)["model"],
        read_model_accounts(spark, data_dir),
        "id",
    )
