"""Data quality and profiling jobs for the raw account table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit.accounts import cleaning_outcome, has_defaulted
from riskframe.credit.schema import ACCOUNT_COLUMNS, LABEL_COLUMN
from riskframe.credit.tables import read_raw_accounts
from riskframe.operators import inspection
from riskframe.operators.summaries import with_total


def account_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw account table."""
    return inspection.table_shape(read_raw_accounts(spark, data_dir))


def account_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return a deterministic preview of the first ``n`` raw accounts by id."""
    return inspection.table_preview(read_raw_accounts(spark, data_dir), ["id"], n)


def account_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names and types of the account table's columns, in order."""
    return inspection.schema_report(read_raw_accounts(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw account field: missing and distinct counts, range, mean and standard deviation."""
    return inspection.column_profile(
        read_raw_accounts(spark, data_dir), ACCOUNT_COLUMNS
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning keeps and drops, by reason, with their default rates.

    A different default rate among the dropped rows indicates that cleaning biases downstream analyses.
    """
    raw_accounts = read_raw_accounts(spark, data_dir)
    outcome_counts = raw_accounts.groupBy(
        cleaning_outcome(raw_accounts).alias("outcome")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(F.col(LABEL_COLUMN).isin(0, 1)).alias("n_labelled"),
        F.count_if(has_defaulted()).alias("n_defaults"),
    )
    return with_total(outcome_counts, "n", []).selectExpr(
        "outcome",
        "n",
        "n / total AS share",
        "n_labelled",
        "try_divide(n_defaults, n_labelled) AS default_rate",
    )
