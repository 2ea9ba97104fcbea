"""Streaming jobs for account deliveries and updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.credit import accounts, deliveries
from riskframe.credit.reports import compute_default_rates
from riskframe.credit.schema import TOTAL_COLUMNS
from riskframe.operators.quantiles import filter_outside_fences, box_fences
from riskframe.operators.summaries import group_sum
from riskframe.runtime.execution import cached, in_parallel
from riskframe.sources.versions import AppendOnlyTable, OutputFolder
from riskframe.streaming.runner import StreamJob, append_job, retractable_report_job
from riskframe.streaming.state import (
    LatestRows,
    current_sum,
    deduplicate_stream,
    signed_count,
    signed_sums,
)

_INGEST_OUTPUTS = ("accounts", "rejects", "file_counts")
_FILE_COUNTS = ("n_lines", "n_rejected", "n_dropped", "n_clean", "n_defaults")
_INITIAL_UPDATE_ID = -(2**63)


def csv_ingest(lines_df: DataFrame, outputs: OutputFolder) -> StreamJob:
    """Build a job that validates streaming CSV lines. Its result is each file's line counts by outcome.

    Each micro-batch appends to the :class:`AppendOnlyTable` outputs ``accounts`` (clean, typed rows),
    ``rejects`` and ``file_counts``.
    """
    clean_sink, reject_sink, count_sink = (
        AppendOnlyTable(outputs.spark, outputs.path(name)) for name in _INGEST_OUTPUTS
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.validate_delivery_lines(batch_df)) as validated_df:
            parsed_df = deliveries.parse_valid_accounts(
                validated_df, keep=deliveries.LINEAGE_COLUMNS
            )
            writes = [
                lambda: clean_sink.append(
                    parsed_df.filter(accounts.is_clean(parsed_df)), batch_id
                ),
                lambda: reject_sink.append(deliveries.rejects(validated_df), batch_id),
            ]
            clean_df, _ = in_parallel(batch_df.sparkSession, writes)
            count_sink.append(_count_lines_by_file(validated_df, clean_df), batch_id)

    def compute_totals() -> DataFrame:
        counts_df = count_sink.read(
            ", ".join(
                ["file_name string", *(f"{name} bigint" for name in _FILE_COUNTS)]
            )
        )
        return group_sum(counts_df, ["file_name"], _FILE_COUNTS)

    return StreamJob(
        lines_df.writeStream.foreachBatch(ingest_batch), outputs, compute_totals
    )


def age_band_report(
    export_df: DataFrame, updates_df: DataFrame, outputs: OutputFolder
) -> StreamJob:
    """Build a job that incrementally maintains account, default, bill and payment totals per age band in ``report``.

    ``export_df`` is also streamed in, as each account's initial version, so it is read only
    once. After that, each micro-batch scans one narrow state row per account and writes only the changed rows.
    """
    initial_version = F.lit(_INITIAL_UPDATE_ID)
    versions_df = _band_contributions(
        export_df, F.lit(False), initial_version, initial_version
    ).unionByName(
        _band_contributions(
            updates_df,
            F.col("is_closed"),
            F.unix_micros("changed_at"),
            F.col("update_id"),
        )
    )

    def aggregate_changes(changes_df: DataFrame) -> DataFrame:
        counts = signed_count().alias("n"), signed_count(F.col("defaulted")).alias(
            "n_defaults"
        )
        sums = (expr for name in TOTAL_COLUMNS for expr in signed_sums(name))
        return (
            changes_df.filter(F.col("age_group").isNotNull())
            .groupBy("age_group")
            .agg(*counts, *sums)
        )

    def finalize_report(band_totals_df: DataFrame) -> DataFrame:
        sums = (current_sum(name).alias(name) for name in TOTAL_COLUMNS)
        return band_totals_df.filter("n > 0").select(
            "age_group", "n", "n_defaults", *sums
        )

    state = LatestRows(
        versions_df, outputs.path("state"), ["id"], ["changed", "update_id"]
    )
    return retractable_report_job(
        state, outputs, "report", ["age_group"], aggregate_changes, finalize_report
    )


def limit_alerts(
    prepared_df: DataFrame, updates_df: DataFrame, outputs: OutputFolder
) -> StreamJob:
    """Build a job that appends to ``alerts`` each update whose credit limit is outside its age band's box-plot fences.

    The ``fences`` are computed from the static accounts in ``prepared_df`` and persisted on the first run, so
    the same thresholds apply after a restart.
    """
    fences_df = outputs["fences"].write_once(
        lambda: box_fences(prepared_df, ["age_group"], "limit_bal")
    )
    limits_df = updates_df.filter(~F.col("is_closed")).select(
        "update_id",
        "id",
        "changed_at",
        accounts.age_group().alias("age_group"),
        "limit_bal",
    )
    # Broadcast the fences (at most seven age bands). Filter before deduplicating so only alerts are kept in state.
    alerts_df = filter_outside_fences(
        limits_df, F.broadcast(fences_df), ["age_group"], "limit_bal"
    ).drop("side")
    return append_job(deduplicate_stream(alerts_df, "update_id"), outputs, "alerts")


def _count_lines_by_file(validated_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    line_counts_df = validated_df.groupBy("file_name").agg(
        F.expr("count_if(verdict <> 'skipped') AS n_lines"),
        F.expr("count_if(verdict = 'rejected') AS n_rejected"),
    )
    clean_counts_df = compute_default_rates(clean_df, ["file_name"]).selectExpr(
        "file_name", "n AS n_clean", "n_defaults"
    )
    df = line_counts_df.join(clean_counts_df, "file_name", "left").fillna(0)
    return df.withColumn("n_dropped", F.expr("n_lines - n_rejected - n_clean")).select(
        "file_name", *_FILE_COUNTS
    )


def _band_contributions(
    versions_df: DataFrame, is_closed: Column, changed_at: Column, update_id: Column
) -> DataFrame:
    """Return each account version's contribution to the report. ``age_group`` is null for excluded versions."""
    is_included = ~is_closed & accounts.is_clean(versions_df)
    return accounts.enrich_accounts(versions_df).select(
        "id",
        changed_at.alias("changed"),
        update_id.alias("update_id"),
        F.when(is_included, F.col("age_group")).alias("age_group"),
        accounts.has_defaulted().alias("defaulted"),
        *TOTAL_COLUMNS,
    )
