"""Jobs that monitor input drift, score drift and model coverage."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit.schema import INPUT_COLUMNS
from riskframe.credit.tables import REQUESTS, read_raw_accounts, read_valid_scores
from riskframe.functions.dates import month_start, utc_date
from riskframe.operators.drift import ks_distances, population_stability
from riskframe.operators.sketches import approx_distinct_to_date
from riskframe.sources.tables import read_table


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's Kolmogorov-Smirnov distance between incoming requests and existing accounts."""
    requests = (
        read_table(spark, data_dir, REQUESTS)
        .select("request_id", *INPUT_COLUMNS)
        .distinct()
    )
    return ks_distances(
        read_raw_accounts(spark, data_dir), requests, INPUT_COLUMNS
    ).withColumnsRenamed(
        {
            "n_baseline": "n_accounts",
            "n_current": "n_requests",
            "mean_baseline": "mean_accounts",
            "mean_current": "mean_requests",
        }
    )


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each model's scores against its first month."""
    return population_stability(
        _load_monthly_scores(spark, data_dir), ["model_name"], "month_start", "score"
    )


def approx_scored_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct accounts scored by each model."""
    coverage = approx_distinct_to_date(
        _load_monthly_scores(spark, data_dir), ["model_name"], "month_start", "id"
    )
    return coverage.withColumnsRenamed(
        {
            "n_rows": "n_scores",
            "n_distinct": "n_accounts",
            "n_distinct_to_date": "n_accounts_to_date",
        }
    )


def _load_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_valid_scores(spark, data_dir).withColumn(
        "month_start", month_start(utc_date("scored_at"))
    )
