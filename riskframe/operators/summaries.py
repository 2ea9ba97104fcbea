"""Counts, sums and shares by category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column
from riskframe.functions.numbers import percent_of
from riskframe.runtime.workspace import materialize


def group_count(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the row count ``n`` for each combination of keys, including null keys."""
    return df.groupBy(*by).agg(F.count("*").alias("n"))


def group_sum(df: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per group in one aggregation, keeping the original column names."""
    return df.groupBy(*by).agg(*(F.sum(measure).alias(measure) for measure in measures))


def grand_total(df: DataFrame, measure: ColumnOrName) -> DataFrame:
    """Return a single row with the measure's ``total``, which is 0 for an empty table."""
    return df.agg(F.coalesce(F.sum(as_column(measure)), F.lit(0)).alias("total"))


def with_total(
    summary_df: DataFrame,
    measure: ColumnOrName,
    by: Sequence[str],
    output_col: str = "total",
) -> DataFrame:
    """Add the measure's total to each row of a summary, per group or overall if ``by`` is empty.

    Expects input already aggregated to one row per category, so that only a group's category rows
    are shuffled to a single task, never the underlying records.
    """
    if by:
        return summary_df.withColumn(
            output_col, F.sum(as_column(measure)).over(Window.partitionBy(*by))
        )
    # The summary is read twice, so materialize it to avoid a second scan of the source data.
    summary_df = materialize(summary_df)
    return summary_df.withColumn(output_col, grand_total(summary_df, measure).scalar())


def with_ratio(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total`` and the two-decimal percentage ``ratio`` to category counts ``n``."""
    return with_total(counts_df, "n", by).withColumn("ratio", percent_of("n", "total"))


def category_share(
    df: DataFrame, category_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count ``n``, ``total`` and percentage ``ratio`` of each category, overall or per group.

    Ratios are rounded independently, so they may not sum to 100.
    """
    return with_ratio(group_count(df, [*by, category_col]), by)


def dimension_counts(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the codes of several columns in one pass, returning ``dimension``, ``code`` and ``n``."""
    codes_df = df.unpivot(list(by), list(dimensions), "dimension", "code")
    return group_count(codes_df, [*by, "dimension", "code"])


def dimension_shares(
    df: DataFrame, dimensions: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`category_share` for several coded columns in one pass."""
    return with_ratio(dimension_counts(df, dimensions, by), [*by, "dimension"])


def normalized_share(shares_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normalize two-decimal ``ratio`` values for use in a pie chart or treemap.

    Adds ``fraction``, which sums to 1, and ``percent``, the equivalent percentage rounded to one decimal.
    """
    # Sum integer basis points so the total doesn't depend on summation order.
    basis_points = F.round(F.col("ratio") * 100).cast("bigint")
    return (
        with_total(shares_df, basis_points, by, "_whole")
        .withColumns(
            {
                "fraction": F.try_divide(basis_points, "_whole"),
                "percent": percent_of(basis_points, "_whole", 1),
            }
        )
        .drop("_whole")
    )


def join_summaries(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join two summaries on ``join_keys``, dropping null and unmatched keys."""
    conflicting_cols = sorted(
        (set(left_df.columns) & set(right_df.columns)) - set(join_keys)
    )
    if conflicting_cols:
        raise ValueError(
            f"Both summaries have measures named: {', '.join(conflicting_cols)}"
        )
    return left_df.join(right_df, list(join_keys))
