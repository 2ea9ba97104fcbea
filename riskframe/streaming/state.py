"""Stateful operators for streams with duplicate, updated and out-of-order rows.

None of them uses a watermark, because the sources have unbounded lateness. State grows with
the number of keys, but each micro-batch writes only the entries it changes.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.latest import pivot_latest_per_key
from riskframe.runtime.execution import cached
from riskframe.runtime.workspace import create_local_df
from riskframe.sources.keyed_table import KeyedTable

SIGN_COLUMN = "sign"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate on a numeric ``key``, regardless of lateness. Rows with the same key must be identical."""
    return _deduplicate_arrow_batches(stream, key).dropDuplicates([key])


class LatestRows:
    """Track the latest row of ``stream`` per ``key``, ordered by ``order_by``, in a state table under ``root``.

    Key and ordering columns must be non-null. All work runs as aggregations and joins in the JVM, so cost
    doesn't depend on how keys are numbered, and hot keys are partially aggregated before the shuffle.
    """

    def __init__(
        self, stream: DataFrame, root: str, key: Sequence[str], order_by: Sequence[str]
    ):
        self.stream = stream
        self._key, self._order = list(key), list(order_by)
        self._table = KeyedTable(stream.sparkSession, root, *key)
        self._table.create(self.no_changes().drop(SIGN_COLUMN))

    def no_changes(self) -> DataFrame:
        """Return an empty changelog with the columns that :meth:`advance` yields."""
        return create_local_df(
            self.stream.sparkSession,
            [],
            f"{self.stream.schema.toNullable().toDDL()}, {SIGN_COLUMN} bigint",
        )

    @contextmanager
    def advance(
        self, batch_df: DataFrame, batch_id: int, reissue_by: Sequence[str] = ()
    ) -> Iterator[DataFrame]:
        """Upsert the batch's newer rows and yield a changelog. Replaying a batch yields the same changelog.

        A row is emitted with ``sign`` 1 when it becomes the latest and -1 when it is superseded, so signed
        sums reflect the current rows. Duplicate and stale rows have no effect. If ``reissue_by`` is set to a
        subset of the key, all rows matching the batch on those columns are retracted and re-emitted.
        """
        key, order_by = self._key, self._order
        value_cols = [
            name for name in batch_df.columns if name not in (*key, *order_by)
        ]
        batch_keys_df = batch_df.select(*(reissue_by or key)).distinct()
        with ExitStack() as cache_stack:
            # Cache the batch for reuse by the lookup and the comparison. The first batch has no state to look up.
            if batch_id:
                cache_stack.enter_context(cached(batch_df))
                # Materialise the keys so Spark knows whether they are small enough to broadcast.
                cache_stack.enter_context(cached(batch_keys_df)).count()
            existing_df = self._table.lookup(batch_keys_df, as_of=batch_id).withColumn(
                "_is_held", F.lit(True)
            )
            union_df = existing_df.unionByName(batch_df, allowMissingColumns=True)
            pivot_conditions = {"old": F.col("_is_held"), "new": F.lit(True)}
            with cached(
                pivot_latest_per_key(
                    union_df, key, order_by, value_cols, pivot_conditions
                )
            ) as pivoted_df:
                changed_df = pivoted_df.filter("NOT old <=> new")
                self._table.replace(changed_df.select(*key, "new.*"), batch_id + 1)
                output_df = pivoted_df if reissue_by else changed_df
                changelog_df = output_df.selectExpr(
                    *key, f"stack(2, -1L, old, 1L, new) AS ({SIGN_COLUMN}, row)"
                )
                yield changelog_df.filter("row IS NOT NULL").select(
                    *key, "row.*", SIGN_COLUMN
                )


def signed_sums(amount_col: str) -> list[Column]:
    """Return partial aggregates that are additive across batches and that :func:`current_sum` combines into a total.

    Adding and then retracting a double leaves rounding error, so finite amounts are summed as decimals.
    The rare amounts too large for that are summed separately, and included only while at least one is current.
    """
    fits_decimal = f"abs({amount_col}) < 1e15"
    return [
        F.expr(
            f"sum(IF({fits_decimal}, CAST({SIGN_COLUMN} * {amount_col} AS DECIMAL(26, 10)), 0)) AS {amount_col}_exact"
        ),
        F.expr(
            f"sum(IF(NOT {fits_decimal}, {SIGN_COLUMN} * {amount_col}, 0D)) AS {amount_col}_outsized"
        ),
        F.expr(
            f"sum(IF(NOT {fits_decimal}, {SIGN_COLUMN}, 0)) AS {amount_col}_n_outsized"
        ),
    ]


def current_sum(amount_col: str) -> Column:
    """Combine a column's :func:`signed_sums` into its total over the current rows, or 0 if there are none."""
    return F.expr(
        f"double({amount_col}_exact) + IF({amount_col}_n_outsized > 0, {amount_col}_outsized, 0D)"
    )


def signed_count(condition: Column | None = None) -> Column:
    """Return an aggregate that counts rows net of retractions, optionally filtered by ``condition``."""
    return F.sum(
        SIGN_COLUMN
        if condition is None
        else F.when(condition, F.col(SIGN_COLUMN)).otherwise(0)
    )


def _deduplicate_arrow_batches(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in each Arrow batch.

    Stateful deduplication has no partial aggregation. This map-side step mitigates skew by reducing
    a hot key to a few rows before the shuffle.
    """

    def keep_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(keep_first, stream.schema)
