"""Jobs that summarize credit limits, bills and payments by age band, branch and region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import accounts, reports, schema, tables
from riskframe.credit.tables import read_banded_accounts, read_clean_accounts
from riskframe.operators.quantiles import box_outliers, box_summary, quantile
from riskframe.operators.reshape import (
    column_name,
    measure_series,
    unpivot_numeric,
    order_categories,
    unpivot_measures,
)
from riskframe.operators.running import running_totals
from riskframe.operators.sketches import approx_quantiles
from riskframe.operators.summaries import group_count, join_summaries
from riskframe.sources.tables import read_table


def credit_limit_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the credit limit for each age band."""
    return reports.limit_boxes(read_clean_accounts(spark, data_dir))


def credit_limit_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the credit limit by education and default status."""
    return box_summary(
        read_clean_accounts(spark, data_dir),
        ["education", schema.LABEL_COLUMN],
        "limit_bal",
    )


def credit_limit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose credit limit is outside the box-plot fences of their age band."""
    limits_df = read_banded_accounts(spark, data_dir).select(
        "id", "age_group", "limit_bal"
    )
    return box_outliers(limits_df, ["age_group"], "limit_bal")


def amount_spread_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of credit limit, total bill and total payment for each branch."""
    measures = ["limit_bal", *schema.TOTAL_COLUMNS]
    unpivoted_df = unpivot_numeric(
        read_clean_accounts(spark, data_dir), ["branch_id"], measures
    )
    box_stats_df = box_summary(unpivoted_df, ["branch_id", "place"], "value")
    return box_stats_df.withColumn("place", column_name(measures)).withColumnRenamed(
        "place", "measure"
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles, p1 and p99 of each amount column per age band in one pass, with 0.1% rank error."""
    return approx_quantiles(
        read_banded_accounts(spark, data_dir),
        ["age_group"],
        schema.AMOUNT_COLUMNS,
        [1, 25, 50, 75, 99],
    )


def bills_vs_payments_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six-month bills with payments across age bands, as two series in long format."""
    return reports.build_bill_and_payment_series(read_clean_accounts(spark, data_dir))


def totals_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the six-month bills and payments of each age band, in wide format."""
    return reports.compute_age_band_totals(read_clean_accounts(spark, data_dir))


def ordered_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per age band, sorted youngest first with nulls last."""
    return order_categories(
        group_count(read_clean_accounts(spark, data_dir), ["age_group"]),
        "age_group",
        schema.AGE_BANDS,
    )


def account_totals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each account's six-month bill and payment totals into two rows."""
    return unpivot_measures(
        read_banded_accounts(spark, data_dir), ["id", "age_group"], schema.TOTAL_COLUMNS
    )


def mean_totals_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean six-month bill and payment per account by age band, as two ordered series."""
    return measure_series(
        account_totals_long(spark, data_dir),
        "age_group",
        "amount",
        "type",
        schema.AGE_BANDS,
    )


def monthly_measure_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean bill and payment per month, in calendar order, as one series per age band and measure."""
    points_sql = ", ".join(
        f"struct('{measure}' AS type, '{month}' AS month_name, {position} AS position, count(*) AS n,"
        f" avg({measure}_{month}) AS mean_amount)"
        for measure in ("bill_amt", "pay_amt")
        for position, month in enumerate(schema.MONTH_SUFFIXES.values(), start=1)
    )
    # Aggregate first so that only seven rows are unpivoted instead of every account.
    band_means_df = (
        read_banded_accounts(spark, data_dir)
        .groupBy("age_group")
        .agg(F.expr(f"array({points_sql})").alias("points"))
    )
    return band_means_df.select("age_group", F.inline("points"))


def settlement_ratio_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment-to-bill ratios by age band and default status.

    Returns the pooled ratio, the exact median of the per-account ratios, and the share of accounts
    that paid at least what they were billed. Accounts without a positive total bill are excluded.
    """
    by = ["age_group", schema.LABEL_COLUMN]
    ratio_totals_df = (
        read_banded_accounts(spark, data_dir)
        .filter("total_bill > 0")
        .groupBy(*by, F.expr("total_pay / total_bill").alias("ratio"))
        .agg(
            F.count("*").alias("n"),
            F.sum("total_bill").alias("billed"),
            F.sum("total_pay").alias("paid"),
            F.expr("count_if(total_pay >= total_bill)").alias("n_settled"),
        )
    )
    return (
        running_totals(ratio_totals_df, by, ["ratio"], ["n"])
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n"),
            (F.sum("paid") / F.sum("billed")).alias("pooled_ratio"),
            quantile("ratio", 0.5).alias("median_ratio"),
            (F.sum("n_settled") / F.sum("n")).alias("settled_share"),
        )
    )


def accounts_beside_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts and total credit limits of existing accounts and incoming requests per branch and age band."""
    by = ["branch_id", "age_group"]

    def summarize_limits(
        df: DataFrame, count_alias: str, limit_alias: str
    ) -> DataFrame:
        return df.groupBy(*by).agg(
            F.count("*").alias(count_alias), F.sum("limit_bal").alias(limit_alias)
        )

    raw_requests_df = read_table(spark, data_dir, tables.REQUESTS)
    requests_df = accounts.enrich_accounts(
        raw_requests_df.filter(accounts.is_scorable(raw_requests_df))
    ).select("request_id", *by, "limit_bal")
    return join_summaries(
        summarize_limits(
            read_banded_accounts(spark, data_dir), "n_accounts", "account_limit"
        ),
        summarize_limits(requests_df.distinct(), "n_requests", "request_limit"),
        by,
    )


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up credit limits, September balances and defaulted balances by branch, by region and overall.

    Region names are trimmed and lowercased before grouping. Negative balances count as zero.
    """
    balance = F.greatest(F.col("bill_amt_sep"), F.lit(0.0))
    measures = {
        "n": F.count("*"),
        "n_defaults": F.count_if(accounts.has_defaulted()),
        "total_limit": F.sum("limit_bal"),
        "balance": F.sum(balance),
        "defaulted_balance": F.sum(
            F.when(accounts.has_defaulted(), balance).otherwise(0.0)
        ),
    }
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    branch_totals_df = (
        read_clean_accounts(spark, data_dir).groupBy("branch_id").agg(*agg_exprs)
    )
    # A rollup of empty input has no grand total, so add a row of zeros to guarantee one.
    zero_row_df = spark.range(1).select(F.lit(None), *(F.lit(0) for _ in measures))
    region = F.coalesce(
        F.nullif(F.lower(F.trim("region_name")), F.lit("")), F.lit(schema.UNKNOWN_LABEL)
    )
    level = (
        F.when(F.grouping("region") == 1, "all")
        .when(F.grouping("branch_id") == 1, "region")
        .otherwise("branch")
    )
    return (
        branch_totals_df.union(zero_row_df)
        .join(read_table(spark, data_dir, tables.BRANCHES), "branch_id", "left")
        .withColumn("region", region)
        .rollup("region", "branch_id")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", "region", "branch_id", *measures)
        .filter("n > 0 OR level = 'all'")
    )
