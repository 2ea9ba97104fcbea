"""Streaming jobs for monthly statements, where a correction supersedes the previous version."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.credit.accounts import is_late
from riskframe.credit.schema import STATEMENT_ORDER
from riskframe.functions.dates import month_start
from riskframe.functions.numbers import finite_or_null
from riskframe.operators.latest import latest_per_key
from riskframe.operators.transitions import current_streaks
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.keyed_table import KeyedTable
from riskframe.sources.versions import OutputFolder
from riskframe.streaming.runner import StreamJob, retractable_report_job
from riskframe.streaming.state import (
    SIGN_COLUMN,
    LatestRows,
    current_sum,
    signed_count,
    signed_sums,
)

MIN_LATE_MONTHS = 3
_WATCH_LIST_SCHEMA = (
    "id bigint, last_month date, streak int, balance double, is_listed boolean"
)


def statement_totals(statements_df: DataFrame, outputs: OutputFolder) -> StreamJob:
    """Maintain statement counts, late counts, and bill and payment totals per month and branch, in ``totals``."""
    value_cols = [
        F.col("branch_id"),
        is_late("pay_status").alias("is_late"),
        finite_or_null("bill_amt").alias("bill"),
        finite_or_null("pay_amt").alias("payment"),
    ]
    group_cols = ["month_start", "branch_id"]

    def aggregate_changes(changes_df: DataFrame) -> DataFrame:
        counts = signed_count().alias("n"), signed_count(F.col("is_late")).alias(
            "n_late"
        )
        return changes_df.groupBy(group_cols).agg(
            *counts, *signed_sums("bill"), *signed_sums("payment")
        )

    def build_report(totals_df: DataFrame) -> DataFrame:
        sums = current_sum("bill").alias("total_bill"), current_sum("payment").alias(
            "total_pay"
        )
        return totals_df.filter("n > 0").select(*group_cols, "n", "n_late", *sums)

    latest_rows = _latest_statements(statements_df, value_cols, outputs)
    return retractable_report_job(
        latest_rows, outputs, "totals", group_cols, aggregate_changes, build_report
    )


def late_payer_watch(
    statements_df: DataFrame, outputs: OutputFolder, min_months: int = MIN_LATE_MONTHS
) -> StreamJob:
    """Maintain a ``watch_list`` of accounts that were late in each of their last ``min_months`` or more calendar months.

    Each micro-batch upserts only those of its accounts that are added to, remain on or are removed from the list.
    """
    watch_list = KeyedTable(outputs.spark, outputs.path("watch_list"), "id")
    watch_list.create(create_local_df(outputs.spark, [], _WATCH_LIST_SCHEMA))

    value_cols = [
        is_late("pay_status").alias("is_late"),
        finite_or_null("bill_amt").alias("balance"),
    ]
    latest_rows = _latest_statements(statements_df, value_cols, outputs)

    def update_watch_list(batch_df: DataFrame, batch_id: int) -> None:
        # The changelog has each affected account's old and new history. Delist it if only the old one qualifies.
        with latest_rows.advance(batch_df, batch_id, reissue_by=["id"]) as history_df:
            streaks_df = current_streaks(
                history_df, ["id", SIGN_COLUMN], "month_start", "is_late", ["balance"]
            )
            updates_df = latest_per_key(
                streaks_df.filter(F.col("streak") >= min_months), ["id"], [SIGN_COLUMN]
            )
            watch_list.replace(
                updates_df.withColumn("is_listed", F.col(SIGN_COLUMN) > 0).drop(
                    SIGN_COLUMN
                ),
                batch_id + 1,
            )

    writer = latest_rows.stream.writeStream.foreachBatch(update_watch_list)
    return StreamJob(
        writer, outputs, lambda: watch_list.read().filter("is_listed").drop("is_listed")
    )


def _latest_statements(
    statements_df: DataFrame, value_cols: list[Column], outputs: OutputFolder
) -> LatestRows:
    """Track ``value_cols`` from the latest statement for each ``id`` and ``month_start``."""
    projected_df = statements_df.select(
        "id",
        month_start("stmt_date").alias("month_start"),
        *STATEMENT_ORDER,
        *value_cols
    )
    return LatestRows(
        projected_df, outputs.path("state"), ["id", "month_start"], STATEMENT_ORDER
    )
