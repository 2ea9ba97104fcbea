"""Reshape tables between wide and long format, and order categories for display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.categories import category_position
from riskframe.functions.columns import quoted


def order_categories(
    df: DataFrame, category_col: str, order: Sequence[str]
) -> DataFrame:
    """Add each category's ``position`` in ``order`` and sort by it. Unlisted categories get null and sort last."""
    return df.withColumn("position", category_position(category_col, order)).orderBy(
        F.asc_nulls_last("position")
    )


def unpivot_measures(
    df: DataFrame, id_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the name in ``type`` and the value in ``amount``."""
    return df.unpivot(list(id_cols), list(measures), "type", "amount")


def measure_series(
    df: DataFrame, x: str, y: str, series_col: str, order: Sequence[str]
) -> DataFrame:
    """Compute line chart points: the mean of ``y`` per series and category ``x``, in the given order."""
    return order_categories(df.groupBy(series_col, x).agg(F.avg(y).alias(y)), x, order)


def unpivot_periods(
    df: DataFrame,
    id_cols: Sequence[str],
    period_col: str,
    columns_by_period: Mapping[int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot repeated groups of columns to one row per period, keeping nulls.

    ``columns_by_period`` maps each period number to an ``{output column: source column}`` mapping.
    """
    structs = []
    for period, column_mapping in columns_by_period.items():
        fields_sql = ", ".join(
            f"{quoted(source)} AS {quoted(name)}"
            for name, source in column_mapping.items()
        )
        structs.append(f"struct({period:d} AS {quoted(period_col)}, {fields_sql})")
    return df.select(*id_cols, F.expr(f"inline(array({', '.join(structs)}))"))


def unpivot_numeric(
    df: DataFrame, id_cols: Sequence[str | Column], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column, with its index in ``place`` and its ``value`` as a double.

    This allows many columns to be processed in one shuffle, keyed by a small integer instead of a name.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.select(
        *id_cols, F.expr(f"posexplode(array({values_sql})) AS (place, value)")
    )


def column_name(columns: Sequence[str], index_col: str = "place") -> Column:
    """Look up the column name for an index produced by :func:`unpivot_numeric`."""
    return F.get(F.lit(list(columns)), F.col(index_col))
