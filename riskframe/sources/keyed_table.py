"""A merge-on-read table whose upsert cost scales with the size of the changes, not the size of the table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.joins import bloom_semi_join
from riskframe.operators.latest import latest_per_key
from riskframe.runtime.files import join_path
from riskframe.runtime.workspace import materialize
from riskframe.sources.versions import VersionedFolder


class KeyedTable:
    """A table with one row per non-null ``key``, stored as a snapshot plus subsequent change sets.

    Snapshots and change sets are committed atomically, so a crash leaves either the old or the new
    table state. After ``compact_after`` change sets, they are compacted into a new snapshot, and
    versions this instance wrote before the previous snapshot are deleted.
    To delete a row, upsert a tombstone (a row flagged as deleted).
    """

    def __init__(
        self, spark: SparkSession, root: str, *key: str, compact_after: int = 20
    ):
        self._spark = spark
        self._key = list(key)
        self._compact_after = compact_after
        self._snapshots = VersionedFolder(spark, join_path(root, "snapshots"))
        self._changes = VersionedFolder(spark, join_path(root, "changes"))

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        self._snapshots.publish_once(df.write.parquet)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        _, snapshot_dir, change_dirs = self._parts()
        snapshot_df = self._spark.read.parquet(snapshot_dir)
        if not change_dirs:
            return snapshot_df
        changes_df = self._spark.read.schema(snapshot_df.schema).parquet(
            *change_dirs.values()
        )
        # The snapshot isn't shuffled as long as the changed keys are small enough to broadcast.
        unchanged_df = snapshot_df.join(
            changes_df.select(self._key), self._key, "left_anti"
        )
        if len(change_dirs) > 1:
            # Version numbers are zero-padded, so file paths sort in version order.
            versioned_df = changes_df.select(
                "*", F.col("_metadata.file_path").alias("_file")
            )
            changes_df = latest_per_key(versioned_df, self._key, ["_file"]).drop(
                "_file"
            )
        return unchanged_df.unionByName(changes_df).select(snapshot_df.columns)

    def lookup(self, keys_df: DataFrame, as_of: int) -> DataFrame:
        """Return the rows matching ``keys_df`` (some or all key columns) as of change set ``as_of``.

        Rows are filtered before deduplication, so non-matching rows are only scanned.
        """
        _, snapshot_dir, change_dirs = self._parts(as_of)
        snapshot_df = self._spark.read.parquet(snapshot_dir)
        if not change_dirs:
            # limit(0) tells the optimizer the table is empty, so it prunes the joins and never computes ``keys_df``.
            return bloom_semi_join(
                snapshot_df.limit(0) if snapshot_df.isEmpty() else snapshot_df, keys_df
            )
        changes_df = self._spark.read.schema(snapshot_df.schema).parquet(
            *change_dirs.values()
        )
        versioned_df = snapshot_df.withColumn("_file", F.lit("")).union(
            changes_df.select("*", "_metadata.file_path")
        )
        return latest_per_key(
            bloom_semi_join(versioned_df, keys_df), self._key, ["_file"]
        ).drop("_file")

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows unconditionally. Keys in ``df`` must be unique.

        Change sets are numbered from 1. Rewriting the same ``version`` is idempotent.
        """
        if version is None:
            version = max(self._changes.versions(), default=0) + 1
        self._changes.write(df, version)
        snapshot_version, _, change_dirs = self._parts()
        if len(change_dirs) >= self._compact_after:
            self._snapshots.write(self.read(), max(change_dirs))
            self._snapshots.retire_before(snapshot_version)
            self._changes.retire_before(snapshot_version + 1)

    def merge(self, updates_df: DataFrame, order: Sequence[str]) -> None:
        """Upsert the latest update per key by ``order``, unless the stored row is at least as recent.

        Stored rows whose first ``order`` column is null are treated as older than any update.
        """
        source_df = materialize(latest_per_key(updates_df, self._key, order))
        target_df = (
            self.read()
            .filter(F.col(order[0]).isNotNull())
            .select(*self._key, F.struct(*order).alias("stored"))
        )
        stale_keys_df = (
            target_df.join(
                source_df.select(*self._key, F.struct(*order).alias("offered")),
                self._key,
            )
            .filter("stored >= offered")
            .select(self._key)
        )
        self.replace(source_df.join(stale_keys_df, self._key, "left_anti"))

    def _parts(self, as_of: float = math.inf) -> tuple[int, str, dict[int, str]]:
        """Return the latest snapshot's version and directory, and the subsequent change sets, all up to ``as_of``."""
        snapshot_version, snapshot_dir = max(
            item for item in self._snapshots.versions().items() if item[0] <= as_of
        )
        change_dirs = self._changes.versions()
        return (
            snapshot_version,
            snapshot_dir,
            {v: change_dirs[v] for v in change_dirs if snapshot_version < v <= as_of},
        )
