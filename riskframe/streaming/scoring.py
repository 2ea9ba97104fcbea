"""Streaming jobs for scoring requests and score logs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.credit import scores
from riskframe.credit.accounts import is_clean
from riskframe.credit.default_model import DefaultModel
from riskframe.credit.schema import DEMOGRAPHIC_COLUMNS, INPUT_COLUMNS
from riskframe.functions.dates import utc_date, within_hours
from riskframe.metrics.confusion import (
    accuracy_of_counts,
    confusion_counts,
    pool_counts,
)
from riskframe.operators.summaries import dimension_counts, with_ratio
from riskframe.sources.versions import OutputFolder
from riskframe.streaming.runner import StreamJob, append_job, report_job
from riskframe.streaming.state import deduplicate_stream

ALLOWED_LATENESS_HOURS = 7 * 24
WINDOW_DAYS = 7


def request_scores(
    requests_df: DataFrame, model: DefaultModel, outputs: OutputFolder
) -> StreamJob:
    """Build a job that scores each request once and returns the scores as its result.

    Scores are appended to ``requests/outcome=scored``. Unscorable requests are quarantined with their
    ``inputs`` in ``requests/outcome=unusable``. Both partitions are written in a single commit.
    """
    scored_df = model.score(
        requests_df, ["request_id", "requested_at", *INPUT_COLUMNS]
    ).select(
        "request_id",
        "requested_at",
        "probability",
        "prediction",
        F.when(~F.col("scorable"), F.struct(*INPUT_COLUMNS)).alias("inputs"),
        F.when(F.col("scorable"), "scored").otherwise("unusable").alias("outcome"),
    )
    job = append_job(
        deduplicate_stream(scored_df, "request_id"),
        outputs,
        "requests",
        partition_by=["outcome"],
    )
    return replace(
        job,
        result=lambda: job.result()
        .filter("outcome = 'scored'")
        .drop("inputs", "outcome"),
    )


def daily_category_shares(
    requests_df: DataFrame,
    outputs: OutputFolder,
    lateness_hours: int = ALLOWED_LATENESS_HOURS,
) -> StreamJob:
    """Maintain the distribution of sex, education and marital status in clean requests per UTC day, in ``shares``.

    A request is included if it reached the issuer within ``lateness_hours``, so each day is final after
    that delay. The filter uses the row's arrival time instead of a watermark, so the same requests
    are counted in an out-of-order replay or after an outage.
    """
    valid_df = requests_df.filter(
        is_clean(requests_df, INPUT_COLUMNS)
        & within_hours("requested_at", "arrived_at", lateness_hours)
    )
    projected_df = valid_df.select(
        "request_id",
        utc_date("requested_at").alias("request_day"),
        *DEMOGRAPHIC_COLUMNS
    )
    counts_df = dimension_counts(
        deduplicate_stream(projected_df, "request_id"),
        DEMOGRAPHIC_COLUMNS,
        ["request_day"],
    )
    return report_job(
        counts_df,
        outputs,
        "shares",
        lambda daily_df: with_ratio(daily_df, ["request_day", "dimension"]),
    )


def model_monitor(
    log_df: DataFrame, outputs: OutputFolder, window_days: int = WINDOW_DAYS
) -> StreamJob:
    """Maintain each model's confusion counts and accuracy over sliding windows, in ``periods``.

    A window starts at every UTC midnight. Scores are pre-aggregated by day, so only the daily counts
    are exploded into the windows that contain them.
    """

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        window_starts = F.sequence(F.date_sub("day", window_days - 1), "day")
        windows_df = pool_counts(
            daily_df.withColumn("period_start", F.explode(window_starts)),
            ["model_name", "period_start"],
        )
        return windows_df.withColumn("accuracy", accuracy_of_counts())

    counts_df = confusion_counts(
        scores.usable(log_df).withColumn("day", utc_date("scored_at")),
        ["model_name", "day"],
    )
    return report_job(counts_df, outputs, "periods", aggregate_windows)
