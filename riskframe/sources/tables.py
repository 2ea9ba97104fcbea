"""Input tables, stored in a single data directory as ``<name>.parquet`` files or directories."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime.files import join_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table. Spark raises if it is missing or isn't Parquet."""
    return spark.read.parquet(table_path(data_dir, name))
