"""Client demographics: the distribution of clean accounts by category."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit import deliveries, reports
from riskframe.credit.accounts import sex_label
from riskframe.credit.schema import DEMOGRAPHIC_COLUMNS, LABEL_COLUMN
from riskframe.credit.tables import read_validated_lines, read_clean_accounts
from riskframe.functions.categories import share_caption
from riskframe.functions.numbers import percent_of
from riskframe.operators.summaries import (
    category_share,
    dimension_shares,
    grand_total,
    group_count,
    normalized_share,
)


def share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data from CSV deliveries showing account shares by sex, default and marital status."""
    return reports.build_share_chart_data(
        deliveries.prepare_delivered_accounts(read_validated_lines(spark, data_dir))
    )


def category_share_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each sex, education, marital and default code per branch."""
    return dimension_shares(
        read_clean_accounts(spark, data_dir),
        [*DEMOGRAPHIC_COLUMNS, LABEL_COLUMN],
        ["branch_id"],
    )


def default_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of accounts by default status."""
    return category_share(read_clean_accounts(spark, data_dir), LABEL_COLUMN)


def demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts for each combination of sex, education and marital status."""
    return group_count(read_clean_accounts(spark, data_dir), DEMOGRAPHIC_COLUMNS)


def account_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the demographic counts to get the number of clean accounts, the denominator for all shares."""
    return grand_total(demographic_counts(spark, data_dir), "n")


def marital_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the marital status pie chart slices, normalizing the rounded shares to sum to 1."""
    return normalized_share(
        category_share(read_clean_accounts(spark, data_dir), "marriage")
    )


def sex_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chart caption with the label and percentage for each sex."""
    shares_df = category_share(read_clean_accounts(spark, data_dir), "sex")
    return shares_df.select(
        "sex", "ratio", share_caption(sex_label("sex"), "ratio").alias("caption")
    )


def default_percent_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's default rate as a percentage, rounded to two decimal places."""
    rates_df = reports.compute_default_rates(
        read_clean_accounts(spark, data_dir), ["branch_id"]
    )
    return rates_df.select(
        "branch_id", "n", "n_defaults", percent_of("n_defaults", "n").alias("percent")
    )
