"""Helpers for referencing columns whose names may contain special characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return a Column expression unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value
