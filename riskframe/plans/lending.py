"""Lending jobs built on the default model: credit allocation, risk review, score explanations and retraining.

The jobs share the ``model`` in their ``output_dir``. It is trained only if missing, and replaced
only by :func:`refresh_default_model`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import accounts, tables
from riskframe.credit.account_book import current_accounts
from riskframe.credit.default_model import (
    DefaultModel,
    Experiment,
    score_test_set,
    load_or_train_model,
)
from riskframe.credit.schema import (
    BILL_COLUMNS,
    INPUT_COLUMNS,
    LABEL_COLUMN,
    PAYMENT_COLUMNS,
    STATEMENT_YEAR,
    STATUS_COLUMNS,
)
from riskframe.credit.statements import pivot_monthly_statements
from riskframe.functions.scores import DECISION_THRESHOLD
from riskframe.metrics.curves import ThresholdSweep
from riskframe.models.training import with_label
from riskframe.operators.cleaning import is_complete
from riskframe.operators.running import running_totals
from riskframe.operators.splits import train_test_split
from riskframe.runtime.execution import in_parallel
from riskframe.runtime.files import join_path, write_bytes
from riskframe.runtime.workspace import materialize, create_local_df
from riskframe.sources.tables import read_table
from riskframe.sources.versions import OutputFolder, job_outputs

_COMPARISON = "version string, n_train bigint, n_test bigint, n_defaults bigint, auc double, is_active boolean"


def allocate_credit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Approve requested credit limits in ascending order of risk until the budget is exhausted.

    The budget defaults to half the total of the valid requests. Requests with a default probability above
    ``DECISION_THRESHOLD`` are never approved. Writes the results to ``decisions``, and requests that are
    unscorable or have no positive limit to ``unusable``.
    """
    outputs = job_outputs(spark, output_dir, "allocate_credit")
    predictions = _model(outputs, data_dir).score(
        read_table(spark, data_dir, tables.REQUESTS), ["request_id", "limit_bal"]
    )
    scored = materialize(
        predictions.drop("margin", "prediction").dropDuplicates(["request_id"])
    )
    is_valid = F.expr("(scorable AND limit_bal > 0) IS TRUE")
    outputs["unusable"].write(
        scored.filter(~is_valid).selectExpr(
            "request_id", "IF(scorable, 'no_limit', 'unclean_inputs') AS reason"
        )
    )
    valid_requests = scored.filter(is_valid).withColumn("requests", F.lit(1))
    ranked = running_totals(
        valid_requests, [], ["probability", "request_id"], ["requests", "limit_bal"]
    )
    running_limit = F.col("limit_bal_before") + F.col("limit_bal")
    effective_budget = F.col("limit_bal_total") / 2 if budget is None else F.lit(budget)
    decisions = ranked.select(
        "request_id",
        "limit_bal",
        "probability",
        (F.col("requests_before") + 1).alias("place"),
        running_limit.alias("running_limit"),
        (
            (F.col("probability") <= DECISION_THRESHOLD)
            & (running_limit <= effective_budget)
        ).alias("approved"),
    )
    return outputs["decisions"].write(decisions)


def review_account_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = STATEMENT_YEAR,
) -> DataFrame:
    """Rescore accounts on their April to September statements and flag those newly above the decision threshold.

    Writes the results to ``review``, and accounts that have statements but can't be reviewed to ``set_aside``.
    """
    outputs = job_outputs(spark, output_dir, "review_account_risk")
    model = _model(outputs, data_dir)
    monthly_columns = (*STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS)
    static_columns = [
        "id",
        *(name for name in INPUT_COLUMNS if name not in monthly_columns),
    ]
    baseline_scores = model.score(
        tables.read_model_accounts(spark, data_dir), static_columns
    )
    histories = pivot_monthly_statements(
        read_table(spark, data_dir, tables.STATEMENTS), year
    )
    joined = histories.join(
        baseline_scores.selectExpr(*static_columns, "probability AS old_probability"),
        "id",
        "left",
    )
    incomplete_reason = F.when(
        ~is_complete(joined, monthly_columns, finite=True), "incomplete_statements"
    )
    validated = joined.withColumn(
        "reason",
        F.when(F.isnull("old_probability"), "no_usable_account").otherwise(
            incomplete_reason
        ),
    )
    scored = materialize(model.score(validated, ["id", "reason", "old_probability"]))

    outputs["set_aside"].write(
        scored.filter("reason IS NOT NULL").select("id", "reason")
    )
    is_newly_flagged = (F.col("probability") > DECISION_THRESHOLD) & (
        F.col("old_probability") <= DECISION_THRESHOLD
    )
    review = scored.filter("reason IS NULL").select(
        "id",
        "old_probability",
        F.col("probability").alias("new_probability"),
        is_newly_flagged.alias("newly_flagged"),
    )
    return outputs["review"].write(review)


def explain_request_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each request's eight reason codes by their contribution to its score, relative to the training mean."""
    model = _model(job_outputs(spark, output_dir, "explain_request_scores"), data_dir)
    train, _ = train_test_split(tables.read_model_accounts(spark, data_dir), "id")
    requests = read_table(spark, data_dir, tables.REQUESTS).dropDuplicates(
        ["request_id"]
    )
    return model.explain(
        requests, ["request_id"], model.feature_means(train).first().asDict()
    )


def refresh_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the updated accounts, compare old and new AUC on the same test set, and activate the better model.

    ``old_model`` is trained once on the account export. Every run writes ``new_model`` and
    ``comparison``, then publishes the selected model as ``model``, with its name in the ``VERSION`` file.
    Publishing happens last, so an interrupted run still leaves a complete model for scoring.
    """
    outputs = job_outputs(spark, output_dir, "refresh_default_model")
    exported_accounts = tables.read_model_accounts(spark, data_dir)
    models = {"old": load_or_train_model(outputs["old_model"], exported_accounts, "id")}

    def save_model_version(version: str, model_dir: str) -> None:
        models[version].save(model_dir)
        write_bytes(spark, join_path(model_dir, "VERSION"), version.encode())

    outputs["model"].publish_once(partial(save_model_version, "old"))
    updated_accounts = current_accounts(
        tables.read_raw_accounts(spark, data_dir),
        read_table(spark, data_dir, tables.UPDATES),
    )
    experiment = Experiment(
        with_label(
            accounts.filter_model_eligible(accounts.prepare_accounts(updated_accounts)),
            LABEL_COLUMN,
        ),
        "id",
    )
    models["new"] = experiment.fit()
    outputs["new_model"].publish(models["new"].save)

    def compute_auc(model: DefaultModel) -> float | None:
        scores = score_test_set(model, experiment.test, "id").withColumnRenamed(
            "probability", "score"
        )
        return ThresholdSweep(scores).separation().agg(F.max("auc")).first()[0]

    old_auc, new_auc, n_old_train, (n_test, n_defaults) = in_parallel(
        spark,
        [
            partial(compute_auc, models["old"]),
            partial(compute_auc, models["new"]),
            train_test_split(exported_accounts, "id")[0].count,
            experiment.test.selectExpr("count(*)", "count_if(label = 1)").first,
        ],
    )
    should_promote = None not in (old_auc, new_auc) and new_auc > old_auc
    rows = [
        ("old", n_old_train, n_test, n_defaults, old_auc, not should_promote),
        (
            "new",
            experiment.n_rows - n_test,
            n_test,
            n_defaults,
            new_auc,
            should_promote,
        ),
    ]
    comparison = outputs["comparison"].write(create_local_df(spark, rows, _COMPARISON))
    outputs["model"].publish(
        partial(save_model_version, "new" if should_promote else "old")
    )
    return comparison


def _model(outputs: OutputFolder, data_dir: str) -> DefaultModel:
    return load_or_train_model(
        outputs["model"], tables.read_model_accounts(outputs.spark, data_dir), "id"
    )
