"""Read Parquet files as a stream and run Structured Streaming jobs on them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from riskframe.operators.summaries import group_sum
from riskframe.runtime.files import is_file, glob_paths, require_literal_path
from riskframe.runtime.session import ROCKSDB_STATE_SETTINGS, session_settings
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.versions import OutputFolder
from riskframe.streaming.state import LatestRows

MAX_BATCH_BYTES = 256 * 2**30
# Number of report versions a running stream retains, so that slow readers can finish.
RETAINED_VERSIONS = 10


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or all existing and new Parquet files in a directory.

    A backlog is processed in micro-batches of about ``max_batch_bytes`` to limit reprocessing after a restart.
    """
    require_literal_path(path)
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"No feed at {path}")
    if is_file(spark, path):
        # The file source only accepts directories and globs, so build a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a function that reads its output.

    The checkpoint and state are stored in ``outputs``, so a job using the same directory resumes from them.
    """

    writer: DataStreamWriter
    outputs: OutputFolder
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new data at each trigger interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def _start(self, **trigger) -> StreamingQuery:
        """Start the query, defaulting to the RocksDB state store. The query retains the settings it starts with."""
        spark = self.outputs.spark
        writer = self.writer.option(
            "checkpointLocation", self.outputs.path("checkpoint")
        )
        with session_settings(
            spark,
            {
                name: spark.conf.get(name, value)
                for name, value in ROCKSDB_STATE_SETTINGS.items()
            },
        ):
            return writer.trigger(**trigger).start()


def report_job(
    totals_df: DataFrame,
    outputs: OutputFolder,
    name: str,
    finalize: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Build a job that writes ``finalize(totals_df)`` as a new report version after each micro-batch.

    ``totals_df`` is a streaming aggregation by date and category, so its size is independent of input volume.
    """
    report = outputs[name]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        report.write(finalize(batch_df), batch_id)
        report.retire_before(batch_id + 1 - RETAINED_VERSIONS)

    def read_report() -> DataFrame:
        return (
            report.read()
            if report.versions()
            else finalize(create_local_df(outputs.spark, [], totals_df.schema.toDDL()))
        )

    return StreamJob(
        totals_df.writeStream.outputMode("complete").foreachBatch(process_batch),
        outputs,
        read_report,
    )


def retractable_report_job(
    latest_rows: LatestRows,
    outputs: OutputFolder,
    name: str,
    group_cols: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Like :func:`report_job`, but with retractions for rows that are later updated.

    ``aggregate`` sums a batch's signed changes by ``group_cols``. These deltas are added to the previous batch's
    running totals in ``ledger``, which makes replays idempotent. The report is ``finalize(ledger)``.
    """
    ledger, report = outputs["ledger"], outputs[name]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with latest_rows.advance(batch_df, batch_id) as changes_df:
            totals_df = aggregate(changes_df)
            if batch_id:
                union_df = outputs.spark.read.parquet(
                    ledger.versions()[batch_id - 1]
                ).unionByName(totals_df)
                totals_df = group_sum(
                    union_df,
                    group_cols,
                    [column for column in union_df.columns if column not in group_cols],
                )
            report.write(finalize(ledger.write(totals_df, batch_id)), batch_id)
        for output in (ledger, report):
            output.retire_before(batch_id + 1 - RETAINED_VERSIONS)

    def read_report() -> DataFrame:
        return (
            report.read()
            if report.versions()
            else finalize(aggregate(latest_rows.no_changes()))
        )

    return StreamJob(
        latest_rows.stream.writeStream.foreachBatch(process_batch), outputs, read_report
    )


def append_job(
    df: DataFrame, outputs: OutputFolder, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends rows to a Parquet table exactly once, using the file sink's commit log."""
    path = outputs.path(name)
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    return StreamJob(
        writer, outputs, lambda: outputs.spark.read.schema(df.schema).parquet(path)
    )
