"""End-to-end study pipeline, from CSV deliveries to stored reports, model and evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import accounts, deliveries, reports
from riskframe.credit.default_model import (
    DefaultModel,
    Experiment,
    evaluate,
    score_test_set,
)
from riskframe.credit.schema import LABEL_COLUMN, TOTAL_COLUMNS
from riskframe.models.training import with_label
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.splits import train_test_split
from riskframe.runtime.execution import in_parallel
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.csv_files import read_lines
from riskframe.sources.versions import OutputFolder


def run_study(spark: SparkSession, input_location: str, output_dir: str) -> DataFrame:
    """Run every stage not yet completed in ``output_dir``, and return the one-row summary.

    ``input_location`` holds CSV files with headers or a ``.parquet`` table of their lines. Each stage
    reads the stored upstream outputs and publishes its own atomically, so rerunning after an
    interruption at any point produces the same outputs:

    * ``loaded`` and ``prepared``: the accepted and rejected lines, and the clean accounts;
    * ``portfolio``, ``shares``, ``limit_boxes`` and ``bills_and_payments``: the reports;
    * ``cross_validation``, ``model`` and ``test_scores``;
    * ``confusion_matrix``, ``pr_curve``, ``roc_curve`` and ``evaluation``;
    * ``summary``.
    """
    outputs = OutputFolder(spark, str(output_dir))
    loaded = _load_valid_lines(outputs, str(input_location))
    prepared = outputs["prepared"].write_once(
        lambda: accounts.prepare_accounts(loaded.drop("id"))
    )
    evaluation, portfolio, *_ = in_parallel(
        spark,
        [
            lambda: outputs["evaluation"].write_once(
                lambda: _train_and_evaluate(prepared, outputs)
            ),
            lambda: outputs["portfolio"].write_once(
                lambda: _compute_portfolio_metrics(loaded, prepared)
            ),
            lambda: outputs["shares"].write_once(
                lambda: reports.build_share_chart_data(prepared)
            ),
            lambda: outputs["limit_boxes"].write_once(
                lambda: reports.limit_boxes(prepared)
            ),
            lambda: outputs["bills_and_payments"].write_once(
                lambda: reports.build_bill_and_payment_series(prepared)
            ),
        ],
    )
    model_metrics = [
        evaluation.select(name).scalar().alias(name)
        for name in ("n_train", "n_test", "accuracy", "auc")
    ]
    return outputs["summary"].write_once(lambda: portfolio.select("*", *model_metrics))


def _load_valid_lines(outputs: OutputFolder, input_location: str) -> DataFrame:
    """Return the stored well-formed lines, ingesting the input first if needed.

    Raises ``ValueError`` if the study was started with a different input location.
    """
    spark = outputs.spark
    if (
        outputs["input"].versions()
        and (original_input := outputs["input"].read().first().location)
        != input_location
    ):
        raise ValueError(
            f"{outputs.root} holds a study of {original_input}; choose another folder for {input_location}"
        )
    lines_table = deliveries.ValidatedLinesTable(outputs["loaded"])
    if not outputs["loaded"].versions():
        validated = deliveries.validate_delivery_lines(
            read_lines(spark, input_location)
        )
        outputs["input"].write_once(
            lambda: create_local_df(spark, [(input_location,)], "location string")
        )
        lines_table.store(validated)
    return lines_table.accounts()


def _compute_portfolio_metrics(loaded: DataFrame, prepared: DataFrame) -> DataFrame:
    totals = prepared.agg(
        F.count("*").alias("n_clean"),
        F.avg(accounts.has_defaulted().cast("double")).alias("default_rate"),
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
    )
    median = exact_quantiles(prepared, [], "limit_bal", {"median": 0.5}).select(
        "median"
    )
    return totals.select(
        loaded.agg(F.count("*")).scalar().alias("n_loaded"),
        "n_clean",
        "default_rate",
        median.scalar().alias("median_limit"),
        *TOTAL_COLUMNS,
    )


def _train_and_evaluate(prepared: DataFrame, outputs: OutputFolder) -> DataFrame:
    labelled = with_label(accounts.filter_model_eligible(prepared), LABEL_COLUMN)

    def train_and_save(path: str) -> None:
        validation, model = Experiment(labelled, "line_id").validate_and_fit()
        outputs["cross_validation"].write_once(
            lambda: validation.to_table(outputs.spark)
        )
        model.save(path)

    train_df, test_df = train_test_split(labelled, "line_id")
    test_scores = outputs["test_scores"].write_once(
        lambda: score_test_set(
            DefaultModel.load(outputs["model"].publish_once(train_and_save)),
            test_df,
            "line_id",
        )
    )
    return evaluate(test_scores, outputs, resume=True).withColumn(
        "n_train", train_df.agg(F.count("*")).scalar()
    )
