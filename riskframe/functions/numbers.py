"""Arithmetic that is deterministic across rows, Spark configurations and partitionings."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and +/-infinity, and null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(value).cast("double")) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and +/-infinity with null."""
    return F.when(is_finite(value), as_column(value))


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, left to right. Any null makes the sum null."""
    return reduce(operator.add, map(as_column, values))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the integer quotient, exact even for counts beyond the precision of a double."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def percent_of(part: ColumnOrName, total: ColumnOrName, decimals: int = 2) -> Column:
    """Return ``100 * part / total`` for two counts, rounded half up, or null if ``total`` is 0.

    Rounding is done on integers. Rounding the floating-point quotient would turn
    37 of 4000, which is exactly 0.925%, into 0.92.
    """
    scale = 10**decimals
    total = F.nullif(as_column(total), F.lit(0))
    doubled_numerator = as_column(part).cast("decimal(20,0)") * (200 * scale)
    return integer_divide(doubled_numerator + total, total * 2) / float(scale)


def stable_hash(key: ColumnOrName, salt: str) -> Column:
    """Hash a key to an integer below 2**32, using the first eight hex digits of the MD5 of ``<salt>:<key>``.

    Any tool with an MD5 function can reproduce it, which makes data splits auditable.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), as_column(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def chi_square_p_value(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail probability of the chi-square distribution, or 1 with no degrees of freedom."""
    dof = as_column(dof)
    # Spark SQL has no incomplete gamma function, but Spark ships Commons Math.
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        dof / 2.0,
        as_column(statistic) / 2.0,
    )
    return F.when(dof > 0, p_value.cast("double")).otherwise(1.0)
