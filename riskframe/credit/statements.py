"""Pivot monthly statements, keeping the latest per account and month."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.credit.schema import MONTH_SUFFIXES, MONTHLY_PREFIXES, STATEMENT_ORDER
from riskframe.functions.numbers import row_sum
from riskframe.operators.latest import pivot_latest_per_key


def pivot_monthly_statements(statements: DataFrame, year: int) -> DataFrame:
    """Pivot to one row per account with the export's 18 monthly columns and ``n_months`` (months with a statement).

    A correction replaces the entire earlier statement, even where the correction has nulls.
    """
    start = date(year, min(MONTH_SUFFIXES), 1)
    end = date(year, max(MONTH_SUFFIXES) + 1, 1)
    in_period = statements.filter(
        (F.col("stmt_date") >= start) & (F.col("stmt_date") < end)
    )
    month_filters = {
        suffix: F.month("stmt_date") == month
        for month, suffix in sorted(MONTH_SUFFIXES.items(), reverse=True)
    }
    pivoted = pivot_latest_per_key(
        in_period, ["id"], STATEMENT_ORDER, list(MONTHLY_PREFIXES), month_filters
    )
    columns = [
        F.col(suffix)[measure].alias(f"{prefix}_{suffix}")
        for measure, prefix in MONTHLY_PREFIXES.items()
        for suffix in month_filters
    ]
    n_months = row_sum(
        F.col(suffix).isNotNull().cast("int") for suffix in month_filters
    )
    return pivoted.select("id", *columns, n_months.alias("n_months"))
