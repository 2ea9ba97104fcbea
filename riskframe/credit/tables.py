"""Readers for the card issuer's source tables and the derived views that most jobs use."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit import accounts, deliveries, scores
from riskframe.credit.schema import LABEL_COLUMN
from riskframe.models.training import with_label
from riskframe.sources.csv_files import read_lines
from riskframe.sources.tables import read_table, table_path

ACCOUNTS = "card_accounts"
BRANCHES = "card_branches"
CSV_LINES = "account_csv_lines"
CSV_FILES = "csv_deliveries"
UPDATES = "account_updates"
STATEMENTS = "card_statements"
REQUESTS = "score_requests"
SCORES = "risk_scores"


def read_raw_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw account export."""
    return read_table(spark, data_dir, ACCOUNTS)


def read_clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read accounts with no unknown codes or missing values, enriched with age band and six-month totals."""
    return accounts.prepare_accounts(read_raw_accounts(spark, data_dir))


def read_banded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean accounts that have an age band."""
    return accounts.banded(read_clean_accounts(spark, data_dir))


def read_model_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the clean accounts eligible for training, with a ``label`` column."""
    return with_label(
        accounts.filter_model_eligible(read_clean_accounts(spark, data_dir)),
        LABEL_COLUMN,
    )


def read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of all CSV deliveries, with each line's validation result in ``verdict``."""
    return deliveries.validate_delivery_lines(
        read_lines(spark, table_path(data_dir, CSV_LINES))
    )


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged scores in [0, 1], labelled or not."""
    return scores.valid(read_table(spark, data_dir, SCORES))


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged scores in [0, 1] that have a known outcome."""
    return scores.usable(read_table(spark, data_dir, SCORES))
