"""Basic table inspection: shape, preview, schema and column statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riskframe.functions.columns import quoted
from riskframe.functions.numbers import finite_or_null
from riskframe.runtime.workspace import create_local_df


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.agg(
        F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns")
    )


def table_preview(df: DataFrame, order_by: Sequence[str], n: int = 20) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only ``n`` rows, avoiding a full sort."""
    return df.orderBy(*order_by).limit(n)


def schema_report(df: DataFrame) -> DataFrame:
    """Return the ``position``, ``name`` and SQL ``type`` of every column."""
    rows = [
        (position, name, data_type)
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_local_df(
        df.sparkSession, rows, "position int, name string, type string"
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns: missing values, exact distinct count, range, mean and sample standard deviation.

    Returns one row per column from a single scan. The distinct count is distributed by value.
    All statistics after the first three counts cover finite values only.
    """
    # Large bigints lose precision as doubles, so include their low bits to keep the distinct count exact.
    structs_sql = ", ".join(
        f"named_struct('place', {index}, 'raw', double({quoted(name)}), 'low_bits', "
        + (
            f"int({quoted(name)} & 4095))"
            if isinstance(df.schema[name].dataType, LongType)
            else "0)"
        )
        for index, name in enumerate(columns)
    )
    profile_df = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .withColumn("value", finite_or_null("raw"))
        .groupBy("place")
        .agg(
            (F.count("*") - F.count("raw")).alias("n_null"),
            (F.count("raw") - F.count("value")).alias("n_not_finite"),
            F.count("value").alias("n_finite"),
            F.count_distinct("value", "low_bits").alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("stddev"),
        )
    )
    count_cols = ["n_null", "n_not_finite", "n_finite", "n_distinct"]
    return attach_column_names(profile_df, columns, "field_name").fillna(0, count_cols)


def attach_column_names(
    summary_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Replace the ``place`` index with the column name in a summary with at most one row per column.

    Columns missing from the summary, e.g. when the table is empty, get a row of nulls.
    """
    names_df = create_local_df(
        summary_df.sparkSession, enumerate(columns), f"place int, {output_col} string"
    )
    return names_df.join(F.broadcast(summary_df), "place", "left").drop("place")
