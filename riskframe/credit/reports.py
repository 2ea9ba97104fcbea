"""Reports on prepared accounts from any source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.credit.accounts import banded, has_defaulted, sex_label
from riskframe.credit.schema import AGE_BANDS, LABEL_COLUMN, TOTAL_COLUMNS
from riskframe.functions.categories import category_position, share_caption
from riskframe.operators.quantiles import box_summary
from riskframe.operators.reshape import unpivot_measures
from riskframe.operators.summaries import dimension_shares, group_sum, normalized_share


def build_share_chart_data(prepared: DataFrame) -> DataFrame:
    """Compute account shares by sex, default and marital status, with the size and caption of each pie slice."""
    shares = normalized_share(
        dimension_shares(prepared, ["sex", LABEL_COLUMN, "marriage"]), ["dimension"]
    )
    label = F.when(F.col("dimension") == "sex", sex_label("code")).otherwise(
        F.col("code").cast("string")
    )
    captioned = shares.withColumns(
        {"label": label, "caption": share_caption(label, "ratio")}
    )
    return captioned.select(
        "dimension",
        "code",
        "label",
        "n",
        "total",
        "ratio",
        "fraction",
        "percent",
        "caption",
    )


def limit_boxes(prepared: DataFrame) -> DataFrame:
    """Compute box-plot statistics of the credit limit per age band."""
    return box_summary(banded(prepared), ["age_group"], "limit_bal")


def compute_age_band_totals(prepared: DataFrame) -> DataFrame:
    """Sum bills and payments per age band."""
    return group_sum(banded(prepared), ["age_group"], TOTAL_COLUMNS)


def build_bill_and_payment_series(prepared: DataFrame) -> DataFrame:
    """Unpivot the age band totals into two long-format series, with each band's ``position`` on the axis."""
    points = unpivot_measures(
        compute_age_band_totals(prepared), ["age_group"], TOTAL_COLUMNS
    )
    return points.select(
        "age_group",
        category_position("age_group", AGE_BANDS).alias("position"),
        "type",
        "amount",
    )


def compute_default_rates(
    prepared: DataFrame, group_cols: Sequence[str | Column]
) -> DataFrame:
    """Compute ``n``, ``n_defaults`` and ``default_rate`` per group."""
    counts = prepared.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.count_if(has_defaulted()).alias("n_defaults")
    )
    return counts.withColumn("default_rate", F.col("n_defaults") / F.col("n"))
