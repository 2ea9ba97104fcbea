"""Compare predicted probabilities with observed rates and calibrate them."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.scores import score_bin
from riskframe.operators.running import SLICE_COLUMN, RangeSlices

_SLICES_PER_MERGE = 32


def calibration_bins(
    scored: DataFrame, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Return ``n``, ``mean_score``, the observed ``positive_rate`` and the ``brier`` score per equal-width score bin."""
    return scored.groupBy(*by, score_bin("score", bins).alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_rate"),
        F.expr("avg(pow(score - label, 2))").alias("brier"),
    )


def isotonic_calibration(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit an exact isotonic regression of ``label`` on ``score``, returning ``n`` and ``calibrated`` per score.

    The pool adjacent violators algorithm (PAVA) gives the same fit in any merge order, so each slice of the
    sorted scores is pooled independently and the remaining blocks are merged in a tree reduction.
    Block rates are distinct fractions, so N rows leave O(N^(2/3)) blocks at worst and about N^(1/3) in practice.
    """
    per_score = scored.groupBy(*by, "score").agg(
        F.count("*").alias("n"), F.expr("count_if(label = 1) AS positives")
    )
    slices = RangeSlices(per_score, by, ["score"])
    points = slices.rows
    initial_blocks = slices.gather(points).withColumns(
        {"first_slice": F.col(SLICE_COLUMN), "last_slice": F.col(SLICE_COLUMN)}
    )
    blocks = _pool_blocks(initial_blocks, by)
    max_slice_id = points.agg(F.max(SLICE_COLUMN)).first()[0]
    while max_slice_id:
        max_slice_id //= _SLICES_PER_MERGE
        blocks = _pool_blocks(
            blocks.withColumn(
                SLICE_COLUMN, F.expr(f"int({SLICE_COLUMN} div {_SLICES_PER_MERGE})")
            ),
            by,
        )

    # Rates increase with score, so a running maximum forward-fills each block's rate across its scores.
    block_starts = blocks.selectExpr(
        *by,
        "score",
        f"explode(sequence(first_slice, last_slice)) AS {SLICE_COLUMN}",
        "positives / n AS rate",
    )
    calibrated = F.max("rate").over(
        Window.partitionBy(*by, SLICE_COLUMN).orderBy("score")
    )
    return (
        slices.gather(points, block_starts)
        .select(*by, "score", "n", calibrated.alias("calibrated"))
        .filter(F.col("n").isNotNull())
    )


def _pool_blocks(blocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge adjacent blocks within each slice until their rates are strictly increasing.

    Vectorized passes pool all non-increasing runs at once, roughly halving the block count each time.
    Once a pass would remove too few blocks, the remainder are pooled sequentially.
    """

    def pool_adjacent_violators(table: pa.Table) -> pa.Table:
        table = table.sort_by("score")
        starts = np.arange(len(table))
        counts = np.array([table["n"].to_numpy(), table["positives"].to_numpy()])
        while True:
            run_starts = np.flatnonzero(np.diff(counts[1] / counts[0], prepend=-1) > 0)
            if len(run_starts) > 0.9 * len(starts):
                break
            starts = starts[run_starts]
            counts = np.add.reduceat(counts, run_starts, axis=1)
        block_starts, sizes, positive_counts = [], [], []
        for start, n, positives in zip(starts.tolist(), *counts.tolist()):
            while block_starts and positive_counts[-1] * n >= positives * sizes[-1]:
                start = block_starts.pop()
                n = n + sizes.pop()
                positives = positives + positive_counts.pop()
            block_starts.append(start)
            sizes.append(n)
            positive_counts.append(positives)
        block_ends = [next_start - 1 for next_start in (*block_starts[1:], len(table))]
        pooled = {name: table[name].take(block_starts) for name in table.column_names}
        return pa.table(
            pooled
            | {
                "last_slice": table["last_slice"].take(block_ends),
                "n": sizes,
                "positives": positive_counts,
            }
        )

    return blocks.groupBy(*by, SLICE_COLUMN).applyInArrow(
        pool_adjacent_violators, blocks.schema
    )
