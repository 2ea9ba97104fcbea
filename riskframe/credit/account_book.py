"""Account snapshot table, maintained by upserting account updates."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.credit.schema import ACCOUNTS_SCHEMA, UPDATE_ORDER
from riskframe.operators.latest import latest_per_key
from riskframe.runtime.workspace import materialize
from riskframe.sources.keyed_table import KeyedTable


class AccountSnapshotTable:
    """The latest record for each account, with the timestamp and id of the update that produced it.

    Closed accounts are kept as tombstones so that an older, late-arriving update can't reopen them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, "id")

    def create(self, export: DataFrame) -> None:
        """Create the table from an account export if it doesn't exist. Any update takes precedence over the export."""
        metadata_defaults = [
            "false AS is_closed",
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS update_id",
        ]
        self._table.create(
            export.selectExpr(*ACCOUNTS_SCHEMA.names, *metadata_defaults)
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert and close accounts, ignoring duplicate and stale updates."""
        self._table.merge(
            updates.select(*ACCOUNTS_SCHEMA.names, "is_closed", *UPDATE_ORDER),
            UPDATE_ORDER,
        )

    def open_accounts(self) -> DataFrame:
        """Return the open accounts in the export schema."""
        return self._table.read().filter("NOT is_closed").select(ACCOUNTS_SCHEMA.names)


def current_accounts(export: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ``updates`` to ``export`` and return the open accounts, without creating a snapshot table."""
    columns = ACCOUNTS_SCHEMA.names
    latest = materialize(
        latest_per_key(
            updates.select(*columns, "is_closed", *UPDATE_ORDER), ["id"], UPDATE_ORDER
        )
    )
    unchanged = export.select(columns).join(latest.select("id"), "id", "left_anti")
    return unchanged.union(latest.filter("NOT is_closed").select(columns))
