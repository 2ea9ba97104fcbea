"""Validate the lines of CSV deliveries and parse them into account records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.credit.accounts import prepare_accounts
from riskframe.credit.schema import (
    ACCOUNTS_SCHEMA,
    DELIVERY_SCHEMA,
    ACCOUNT_COLUMNS,
    LINES_SCHEMA,
)
from riskframe.operators.cleaning import drop_by_position, rename_by_position
from riskframe.runtime.session import session_settings
from riskframe.sources import numeric_csv
from riskframe.sources.versions import VersionedFolder

LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")

_REJECT_COLUMNS = (*LINEAGE_COLUMNS, "line_text", *numeric_csv.ERROR_COLUMNS)


def validate_delivery_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against the 25-column delivery schema and record the result in ``verdict``."""
    return numeric_csv.validate_lines(lines, DELIVERY_SCHEMA)


def parse_valid_accounts(
    validated: DataFrame, keep: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Parse well-formed lines into the ``keep`` columns, ``id`` and the 24 account fields, without cleaning."""
    return rename_by_position(
        numeric_csv.accepted_rows(validated, DELIVERY_SCHEMA, keep),
        ("id", *ACCOUNT_COLUMNS),
        keep,
    )


def select_named_fields(
    validated: DataFrame, names: Sequence[str] = ACCOUNT_COLUMNS
) -> DataFrame:
    """Parse well-formed lines into named columns, keyed by ``line_id``.

    The source index column is dropped because its values may be missing or duplicated.
    """
    key_cols = ["line_id"]
    without_index = drop_by_position(
        numeric_csv.accepted_rows(validated, DELIVERY_SCHEMA, key_cols), len(key_cols)
    )
    return rename_by_position(without_index, names, key_cols)


def prepare_delivered_accounts(validated: DataFrame) -> DataFrame:
    """Parse well-formed lines into accounts, then clean and enrich them."""
    return prepare_accounts(select_named_fields(validated))


def rejects(validated: DataFrame) -> DataFrame:
    """Return malformed lines with their lineage, raw text and rejection reason."""
    return numeric_csv.rejected_lines(
        validated, DELIVERY_SCHEMA, [*LINEAGE_COLUMNS, "line_text"]
    )


class ValidatedLinesTable:
    """Validated delivery lines, stored as a single table partitioned by ``verdict``."""

    def __init__(self, folder: VersionedFolder):
        self._folder = folder

    def store(self, validated: DataFrame) -> None:
        """Parse valid lines and add error details to rejected ones in a single pass, then publish both together."""
        parsed = numeric_csv.parse_validated_lines(
            validated, DELIVERY_SCHEMA, LINEAGE_COLUMNS
        )
        renamed = rename_by_position(
            parsed, ("id", *ACCOUNT_COLUMNS), ["verdict", *_REJECT_COLUMNS]
        )
        # One concurrent writer per verdict partition avoids a sort in each task.
        with session_settings(
            validated.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
        ):
            self._folder.publish(renamed.write.partitionBy("verdict").parquet)

    def accounts(self) -> DataFrame:
        """Read the well-formed lines, in the format returned by :func:`parse_valid_accounts`."""
        return (
            self._read()
            .filter("verdict = 'accepted'")
            .select("line_id", "id", *ACCOUNT_COLUMNS)
        )

    def rejects(self) -> DataFrame:
        """Read the malformed lines, in the format returned by :func:`rejects`."""
        return self._read().filter("verdict = 'rejected'").select(*_REJECT_COLUMNS)

    def _read(self) -> DataFrame:
        # Use an explicit schema: input with no data lines produces no files to infer it from.
        validation_ddl = "reason string, n_values int, bad_position int, verdict string"
        schema = f"{LINES_SCHEMA.toDDL()}, {ACCOUNTS_SCHEMA[: len(DELIVERY_SCHEMA)].toDDL()}, {validation_ddl}"
        return self._folder.spark.read.schema(schema).parquet(self._folder.latest())
