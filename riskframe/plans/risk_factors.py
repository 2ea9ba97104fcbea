"""Default risk factor analysis: segments, payment behaviour and statistical associations between fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import accounts, schema
from riskframe.credit.reports import compute_default_rates
from riskframe.credit.tables import (
    read_banded_accounts,
    read_clean_accounts,
    read_model_accounts,
    read_raw_accounts,
)
from riskframe.functions.categories import category_position
from riskframe.functions.streaks import trailing_streak_length, longest_streak
from riskframe.metrics.classification import classification_report
from riskframe.operators.association import independence_tests, information_value
from riskframe.operators.correlation import pairwise_correlations
from riskframe.operators.summaries import with_total
from riskframe.operators.transitions import project_share
from riskframe.runtime.workspace import materialize


def default_rate_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and mean limit by sex, education, marital status and age band, with all subtotals.

    A null in a dimension column marks a subtotal over all of its values.
    """
    dimensions = [*schema.DEMOGRAPHIC_COLUMNS, "age_group"]
    # Pre-aggregate at the finest grain so the cube doesn't expand every account row 16 times.
    base_aggregates = (
        read_banded_accounts(spark, data_dir)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("size"),
            F.count_if(accounts.has_defaulted()).alias("defaults"),
            F.sum("limit_bal").alias("limits"),
        )
    )
    return base_aggregates.cube(*dimensions).agg(
        F.sum("size").alias("n"),
        F.sum("defaults").alias("n_defaults"),
        (F.sum("defaults") / F.sum("size")).alias("default_rate"),
        (F.sum("limits") / F.sum("size")).alias("mean_limit"),
    )


def default_rate_by_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of accounts and the default rate for each credit utilization band."""
    band_rates = compute_default_rates(
        read_clean_accounts(spark, data_dir),
        [accounts.utilization_band().alias("band")],
    )
    position = category_position(
        "band", [*schema.UTILIZATION_BANDS, schema.NO_LIMIT_BAND]
    )
    return with_total(band_rates, "n", []).select(
        "band",
        position.alias("position"),
        "n",
        (F.col("n") / F.col("total")).alias("share"),
        "default_rate",
    )


def default_rate_by_late_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by longest and current (as of September) streak of consecutive late months."""
    late_flags = [
        accounts.is_late(status) for status in reversed(schema.STATUS_COLUMNS)
    ]
    streaks = [
        longest_streak(late_flags).alias("longest_streak"),
        trailing_streak_length(late_flags).alias("current_streak"),
    ]
    return compute_default_rates(read_clean_accounts(spark, data_dir), streaks)


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between repayment statuses, with account counts and balances."""
    transitions = (
        accounts.build_status_transitions(read_clean_accounts(spark, data_dir))
        .groupBy("month_no", "from_status", "to_status")
        .agg(F.count("*").alias("n"), F.sum("bill").alias("balance"))
    )
    return with_total(transitions, "n", ["month_no", "from_status"]).selectExpr(
        "month_no", "from_status", "to_status", "n", "n / total AS rate", "balance"
    )


def status_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class metrics for a persistence forecast that uses August's repayment status to predict September's."""
    return classification_report(
        read_raw_accounts(spark, data_dir), label="pay_sep", prediction="pay_aug"
    )


def status_projection(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Project each branch's share of late accounts, assuming its observed status transition rates stay constant."""
    branch_accounts = read_clean_accounts(spark, data_dir).filter(
        F.col("branch_id").isNotNull()
    )
    # Each account's last transition ends in its current status, so one scan yields transitions and initial states.
    transitions = materialize(
        accounts.build_status_transitions(branch_accounts, ["branch_id"])
        .groupBy(
            "branch_id",
            F.col("from_status").alias("from_state"),
            F.col("to_status").alias("to_state"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("month_no") == max(schema.MONTH_SUFFIXES)).alias("n_last"),
        )
    )
    initial_states = transitions.selectExpr(
        "branch_id", "to_state AS state", "n_last AS n"
    )
    projected = project_share(
        transitions, initial_states, ["branch_id"], accounts.is_late, months
    )
    return projected.withColumnsRenamed({"step": "months_ahead", "share": "late_share"})


def field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations of account fields to find redundant and predictive inputs."""
    return pairwise_correlations(
        read_clean_accounts(spark, data_dir), "id", schema.ACCOUNT_COLUMNS
    )


def default_association_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which categorical fields are associated with default, and how strongly."""
    categorical_columns = [
        *schema.DEMOGRAPHIC_COLUMNS,
        "age_group",
        *schema.STATUS_COLUMNS,
    ]
    return independence_tests(
        read_model_accounts(spark, data_dir), categorical_columns, schema.LABEL_COLUMN
    )


def input_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each input into deciles and compute weight of evidence and information value against the default label."""
    bins = information_value(
        read_model_accounts(spark, data_dir), schema.INPUT_COLUMNS, schema.LABEL_COLUMN
    )
    return bins.withColumnRenamed("n_positive", "n_defaults")
