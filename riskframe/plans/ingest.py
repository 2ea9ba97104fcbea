"""Jobs for data ingestion, incremental updates and export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import deliveries, tables
from riskframe.credit.account_book import AccountSnapshotTable
from riskframe.credit.schema import STATEMENT_YEAR
from riskframe.credit.statements import pivot_monthly_statements
from riskframe.runtime.execution import in_parallel
from riskframe.sources import whole_csv
from riskframe.sources.export import FILE_FORMATS, export_table, read_export
from riskframe.sources.tables import read_table
from riskframe.sources.versions import job_outputs


def load_account_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV deliveries into the typed table ``loaded``, separating malformed lines by validation result.

    No cleaning is applied: unknown codes, missing values and duplicate lines are preserved.
    """
    lines_table = deliveries.ValidatedLinesTable(
        job_outputs(spark, output_dir, "load_account_csv")["loaded"]
    )
    lines_table.store(tables.read_validated_lines(spark, data_dir))
    return lines_table.accounts()


def prepare_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and enrich CSV deliveries into the ``prepared`` table used by downstream reports and models."""
    prepared = deliveries.prepare_delivered_accounts(
        tables.read_validated_lines(spark, data_dir)
    )
    return job_outputs(spark, output_dir, "prepare_accounts")["prepared"].write(
        prepared
    )


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected CSV lines with their location and rejection reason, so senders can fix them."""
    return deliveries.rejects(tables.read_validated_lines(spark, data_dir)).drop(
        "line_text"
    )


def audit_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered CSV file's parse status, failure reason, layout and record count."""
    return whole_csv.with_layout(
        whole_csv.audit_files(read_table(spark, data_dir, tables.CSV_FILES), "file_id")
    )


def read_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all readable CSV deliveries into records of field values, regardless of layout."""
    records = whole_csv.read_records(
        read_table(spark, data_dir, tables.CSV_FILES), "file_id"
    )
    return whole_csv.with_layout(records).select(
        "file_id", "layout", "record_no", "values"
    )


def profile_csv_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count missing values for each CSV layout, using all of its records."""
    return whole_csv.profile_layouts(
        whole_csv.read_records(read_table(spark, data_dir, tables.CSV_FILES), "file_id")
    )


def merge_account_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new, changed and closed accounts into the stored ``accounts`` table.

    The first run initializes the table from the account export. Later runs on the same ``output_dir`` write only changes.
    """
    snapshot_table = AccountSnapshotTable(
        spark, job_outputs(spark, output_dir, "merge_account_updates").path("accounts")
    )
    snapshot_table.create(tables.read_raw_accounts(spark, data_dir))
    snapshot_table.apply(read_table(spark, data_dir, tables.UPDATES))
    return snapshot_table.open_accounts()


def rebuild_monthly_history(
    spark: SparkSession, data_dir: str, year: int = STATEMENT_YEAR
) -> DataFrame:
    """Rebuild each account's 18 monthly columns, April to September, from statements and their corrections."""
    return pivot_monthly_statements(
        read_table(spark, data_dir, tables.STATEMENTS), year
    )


def export_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the account updates as ``parquet`` and ``csv``, then read both back and return their union."""
    outputs = job_outputs(spark, output_dir, "export_updates")
    updates = read_table(spark, data_dir, tables.UPDATES)

    def export_and_read_back(file_format: str) -> DataFrame:
        export_table(updates, outputs.path(file_format), file_format)
        exported = read_export(
            spark, outputs.path(file_format), file_format, updates.schema
        )
        return exported.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.union,
        in_parallel(
            spark, [partial(export_and_read_back, fmt) for fmt in FILE_FORMATS]
        ),
    )
