"""Pairwise Pearson and Spearman correlations between numeric columns."""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.columns import quoted
from riskframe.operators.reshape import unpivot_numeric
from riskframe.operators.running import running_totals
from riskframe.operators.summaries import group_count
from riskframe.runtime.execution import in_parallel
from riskframe.runtime.workspace import materialize, create_local_df

# A value is common if it occurs in at least 1 in N rows, so each column has at most N common values.
_MAX_COMMON_VALUES = 2000


def pairwise_correlations(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for each column pair (``field_a``, ``field_b``); null if either is constant.

    Columns must be non-null and finite, and ``key`` must be unique. Ranks are exact, and tied values
    get their average rank.
    """
    jobs = [
        lambda: correlation_matrix(df, columns),
        lambda: correlation_matrix(_rank_columns(df, key, columns), columns),
    ]
    matrices = in_parallel(df.sparkSession, jobs)
    rows = [
        (
            columns[a],
            columns[b],
            *(None if np.isnan(matrix[a, b]) else matrix[a, b] for matrix in matrices),
        )
        for a, b in combinations(range(len(columns)), 2)
    ]
    return create_local_df(
        df.sparkSession,
        rows,
        "field_a string, field_b string, pearson double, spearman double",
    )


def _rank_columns(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its rank, for columns of any cardinality.

    Common values would skew the join, so their ranks come from a broadcast lookup of bounded size.
    Only rare values go through a regular join.
    """
    counts_df = group_count(unpivot_numeric(df, [], columns), ["place", "value"])
    ranks_df = running_totals(counts_df, ["place"], ["value"], ["n"]).selectExpr(
        "place",
        "value",
        "n_before + (n + 1) / 2 AS rank",
        f"n * {_MAX_COMMON_VALUES} >= n_total AS is_common",
    )
    ranks_df = materialize(ranks_df)
    long_df = unpivot_numeric(df, [key], columns)
    on = ["place", "value"]
    hot_df = F.broadcast(ranks_df.filter("is_common"))
    joined_df = long_df.join(hot_df, on).union(
        long_df.join(hot_df, on, "left_anti").join(ranks_df.filter("NOT is_common"), on)
    )
    # Shuffling narrow unpivoted rows is cheaper than shuffling wide, mostly null partial aggregates.
    grouped = joined_df.select(key, "place", "rank").repartition(key).groupBy(key)
    return grouped.agg(
        *(
            F.expr(f"max(IF(place = {index}, rank, NULL)) AS {quoted(name)}")
            for index, name in enumerate(columns)
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute Pearson correlations of non-null, finite columns in a single pass; NaN where a column is constant.

    Each partition is reduced to means and centred cross products, which Spark merges per column
    pair. Centring first avoids catastrophic cancellation when the mean is large and the variance small.
    """
    n_columns = len(columns)

    def compute_cross_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n = 0
        shift = None
        sums = np.zeros(n_columns)
        products = np.zeros((n_columns, n_columns))
        for batch in filter(len, batches):
            values = np.stack([column.to_numpy() for column in batch.columns])
            shift = values[:, 0].copy() if shift is None else shift
            values -= shift[:, None]
            n = n + len(batch)
            sums = sums + values.sum(axis=1)
            products = products + values @ values.T
        if n:
            a, b = np.triu_indices(n_columns)
            means = shift + sums / n
            centred = products - np.outer(sums, sums) / n
            yield pa.record_batch(
                [a, b, np.full(len(a), n), means[a], means[b], centred[a, b]],
                names=["a", "b", "n", "mean_a", "mean_b", "product"],
            )

    partials_df = df.selectExpr(
        *(f"double({quoted(name)})" for name in columns)
    ).mapInArrow(
        compute_cross_products,
        "a bigint, b bigint, n bigint, mean_a double, mean_b double, product double",
    )
    pair_window = Window.partitionBy("a", "b")
    pooled_df = (
        partials_df.withColumns(
            {
                name: F.col(name) - F.min(name).over(pair_window)
                for name in ("mean_a", "mean_b")
            }
        )
        .groupBy("a", "b")
        .agg(
            F.expr(
                "sum(product) + sum(n * mean_a * mean_b) - sum(n * mean_a) * sum(n * mean_b) / sum(n)"
            )
        )
    )
    scatter = np.zeros((n_columns, n_columns))
    for a, b, product in pooled_df.collect():
        scatter[a, b] = scatter[b, a] = product
    norms = np.sqrt(np.where(scatter.diagonal() > 0, scatter.diagonal(), np.nan))
    return np.clip(scatter / np.outer(norms, norms), -1.0, 1.0)
