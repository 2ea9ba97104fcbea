"""End-to-end pipeline from CSV ingestion to model evaluation."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit.study import run_study
from riskframe.credit.tables import CSV_LINES
from riskframe.sources.tables import table_path
from riskframe.sources.versions import job_outputs


def full_study_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the resumable load, clean, report and model pipeline on the CSV deliveries and return a one-row summary."""
    return run_study(
        spark,
        table_path(data_dir, CSV_LINES),
        job_outputs(spark, output_dir, "full_study_run").root,
    )
