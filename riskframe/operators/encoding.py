"""Encode categorical columns as numeric indices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.running import running_totals
from riskframe.runtime.workspace import materialize


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_index``: 0.0 for a string column's most frequent value, 1.0 for the next, and so on.

    Ties are broken by code point, and nulls sort last. The indices match MLlib's
    ``StringIndexer``, but the mapping stays in a DataFrame, so it supports any cardinality.
    Spark broadcasts it if its materialised size allows, and otherwise splits skewed partitions in the join.
    """
    counts_df = (
        df.select(F.posexplode(F.array(*columns)).alias("place", "category"))
        .groupBy("place", "category")
        .agg((-F.count("*")).alias("rarity"))
        .withColumns({"is_null": F.col("category").isNull(), "entries": F.lit(1)})
    )
    ranks_df = running_totals(
        counts_df, ["place"], ["is_null", "rarity", "category"], ["entries"]
    )
    index_df = materialize(
        ranks_df.select(
            "place", "category", F.col("entries_before").cast("double").alias("index")
        )
    )
    for position, name in enumerate(columns):
        lookup_df = index_df.filter(F.col("place") == position).select(
            F.col("category").alias("_category"), F.col("index").alias(f"{name}_index")
        )
        df = df.join(
            lookup_df, F.col(name).eqNullSafe(F.col("_category")), "left"
        ).drop("_category")
    return df
