"""Structured Streaming jobs for the input feeds.

Each job processes all available files and returns the stored result. When rerun with the same
``output_dir``, it resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit import schema, tables
from riskframe.credit.default_model import load_or_train_model
from riskframe.sources.tables import table_path
from riskframe.sources.versions import job_outputs
from riskframe.streaming import accounts, scoring, statements
from riskframe.streaming.runner import read_parquet_stream

_FEED_SCHEMAS = {
    tables.ACCOUNTS: schema.ACCOUNTS_SCHEMA,
    tables.CSV_LINES: schema.LINES_SCHEMA,
    tables.UPDATES: schema.UPDATES_SCHEMA,
    tables.STATEMENTS: schema.STATEMENTS_SCHEMA,
    tables.REQUESTS: schema.REQUESTS_SCHEMA,
    tables.SCORES: schema.SCORES_SCHEMA,
}


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean incoming CSV deliveries, appending valid and rejected lines and counting them per file."""
    outputs = job_outputs(spark, output_dir, "stream_csv_ingest")
    return accounts.csv_ingest(
        _read_table_stream(spark, data_dir, tables.CSV_LINES), outputs
    ).catch_up()


def stream_age_band_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update default, bill and payment totals per age band as accounts are opened, changed and closed."""
    outputs = job_outputs(spark, output_dir, "stream_age_band_report")
    snapshot_df = _read_table_stream(spark, data_dir, tables.ACCOUNTS)
    updates_df = _read_table_stream(spark, data_dir, tables.UPDATES)
    return accounts.age_band_report(snapshot_df, updates_df, outputs).catch_up()


def stream_limit_outliers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each account update whose credit limit is outside the IQR fences of its age band."""
    outputs = job_outputs(spark, output_dir, "stream_limit_outliers")
    updates_df = _read_table_stream(spark, data_dir, tables.UPDATES)
    return accounts.limit_alerts(
        tables.read_banded_accounts(spark, data_dir), updates_df, outputs
    ).catch_up()


def stream_statement_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly bill and payment totals per branch as statements and their corrections arrive."""
    outputs = job_outputs(spark, output_dir, "stream_statement_totals")
    return statements.statement_totals(
        _read_table_stream(spark, data_dir, tables.STATEMENTS), outputs
    ).catch_up()


def stream_late_payer_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a watchlist of accounts that have been late for at least three consecutive months."""
    outputs = job_outputs(spark, output_dir, "stream_late_payer_watch")
    return statements.late_payer_watch(
        _read_table_stream(spark, data_dir, tables.STATEMENTS), outputs
    ).catch_up()


def stream_daily_category_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily request shares by sex, education and marital status, accepting data up to one week late."""
    outputs = job_outputs(spark, output_dir, "stream_daily_category_shares")
    return scoring.daily_category_shares(
        _read_table_stream(spark, data_dir, tables.REQUESTS), outputs
    ).catch_up()


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and score incoming requests, quarantining invalid ones.

    The default prediction ``model`` is trained and saved before the first batch. Restarts load it without retraining.
    """
    outputs = job_outputs(spark, output_dir, "stream_scoring")
    model = load_or_train_model(
        outputs["model"], tables.read_model_accounts(spark, data_dir), "id"
    )
    return scoring.request_scores(
        _read_table_stream(spark, data_dir, tables.REQUESTS), model, outputs
    ).catch_up()


def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's confusion counts and accuracy over seven-day sliding windows as labelled scores arrive."""
    outputs = job_outputs(spark, output_dir, "stream_model_monitor")
    return scoring.model_monitor(
        _read_table_stream(spark, data_dir, tables.SCORES), outputs
    ).catch_up()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(data_dir, name), _FEED_SCHEMAS[name])
