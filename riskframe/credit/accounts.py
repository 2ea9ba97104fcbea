"""Account validation rules and derived columns."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.credit import schema
from riskframe.functions.categories import bin_values, decode_labels
from riskframe.functions.columns import ColumnOrName, as_column
from riskframe.functions.numbers import row_sum
from riskframe.operators.cleaning import has_known_codes, is_complete
from riskframe.operators.reshape import unpivot_periods


def is_clean(df: DataFrame, columns: Sequence[str] = schema.ACCOUNT_COLUMNS) -> Column:
    """Return whether education and marital status are known and all ``columns`` are non-null and finite."""
    return has_known_codes(schema.UNKNOWN_CODES) & is_complete(df, columns, finite=True)


def is_scorable(df: DataFrame) -> Column:
    """Return whether the default model can score a row: its inputs are clean and its age falls in a band."""
    return is_clean(df, schema.INPUT_COLUMNS) & (F.col("age") > schema.AGE_EDGES[0])


def cleaning_outcome(df: DataFrame) -> Column:
    """Return the row's first rejection reason, or 'kept' if it passes cleaning."""
    reasons = [
        F.when(~has_known_codes({name: codes}), f"unknown_{name}")
        for name, codes in schema.UNKNOWN_CODES.items()
    ]
    complete = is_complete(df, schema.ACCOUNT_COLUMNS, finite=True)
    return F.coalesce(*reasons, F.when(complete, "kept").otherwise("missing_value"))


def age_group() -> Column:
    """Return the cardholder's age band, or null for ages below 1."""
    return bin_values("age", schema.AGE_EDGES, schema.AGE_BANDS)


def utilization_band() -> Column:
    """Return an enriched account's utilization band (mean monthly bill divided by credit limit)."""
    utilization = F.col("total_bill") / (len(schema.BILL_COLUMNS) * F.col("limit_bal"))
    band = bin_values(utilization, schema.UTILIZATION_EDGES, schema.UTILIZATION_BANDS)
    return F.when(F.col("limit_bal") > 0, band).otherwise(schema.NO_LIMIT_BAND)


def sex_label(code: ColumnOrName) -> Column:
    """Return 'male' for code 1 and 'female' for anything else."""
    return decode_labels(code, schema.SEX_LABELS, schema.OTHER_SEX_LABEL)


def is_late(status: ColumnOrName) -> Column:
    """Return whether a monthly repayment status is at least one month overdue."""
    return as_column(status) > 0


def has_defaulted() -> Column:
    """Return whether the account defaulted in the following month."""
    return F.col(schema.LABEL_COLUMN) == 1


def enrich_accounts(df: DataFrame) -> DataFrame:
    """Add ``age_group`` and the six-month sums ``total_bill`` and ``total_pay``."""
    return df.withColumns(_derived_columns(df.sparkSession))


def prepare_accounts(df: DataFrame) -> DataFrame:
    """Clean and enrich accounts to produce the input for all reports and models."""
    return enrich_accounts(df.filter(is_clean(df)))


def banded(prepared: DataFrame) -> DataFrame:
    """Filter to rows that have an age band."""
    return prepared.filter(F.col("age") > schema.AGE_EDGES[0])


def filter_model_eligible(prepared: DataFrame) -> DataFrame:
    """Filter to prepared accounts eligible for training: those with an age band and a label of 0 or 1."""
    return banded(prepared).filter(F.col(schema.LABEL_COLUMN).isin(0, 1))


def unpivot_monthly_history(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot to six rows per account, with ``month_no``, ``pay_status``, ``bill_amt`` and ``pay_amt``."""
    columns_by_month = {
        month: {
            measure: f"{prefix}_{suffix}"
            for measure, prefix in schema.MONTHLY_PREFIXES.items()
        }
        for month, suffix in schema.MONTH_SUFFIXES.items()
    }
    return unpivot_periods(df, id_cols, "month_no", columns_by_month)


def build_status_transitions(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Return the five month-over-month status transitions for each account.

    Each row has the later ``month_no``, ``from_status``, ``to_status`` and the earlier month's ``bill``.
    """
    columns_by_month = {
        month: {
            "from_status": f"pay_{prev_suffix}",
            "to_status": f"pay_{suffix}",
            "bill": f"bill_amt_{prev_suffix}",
        }
        for (_, prev_suffix), (month, suffix) in pairwise(schema.MONTH_SUFFIXES.items())
    }
    return unpivot_periods(df, id_cols, "month_no", columns_by_month)


@lru_cache(maxsize=1)
def _derived_columns(_session: SparkSession) -> dict[str, Column]:
    """Build the derived column expressions.

    Cached per session because nearly every job needs them and each Column operation is a JVM call.
    """
    return {
        "age_group": age_group(),
        "total_bill": row_sum(schema.BILL_COLUMNS),
        "total_pay": row_sum(schema.PAYMENT_COLUMNS),
    }
