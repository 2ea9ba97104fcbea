"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import ColumnOrName, as_column

WHITE_SPACE = r"\x20\x09-\x0D"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(as_column(text), F.lit(""))


def utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8. Null produces empty bytes."""
    return text_or_empty(text).cast("binary")


def split_words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return F.array_remove(F.split(text_or_empty(text), f"[{WHITE_SPACE}]+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hex64(value: Column) -> Column:
    """Format a 64-bit value, treated as unsigned, as 16 lowercase hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` from ``values``, which must not be empty.

    The values are sent to the JVM as one string, because ``lit`` would make a call per element.
    """
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(id_column: str, text: str) -> Column:
    """Build a non-null composite key that distinguishes documents even if their ids are null or duplicated.

    Keys sort by id, nulls last, and then by a hash of the text. Rows with the same id and text share a key.
    """
    identifier = as_column(id_column)
    return F.struct(
        identifier.isNull().alias("lacks_id"),
        identifier.alias("id"),
        F.xxhash64(text_or_empty(text)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column.

    The struct goes through ``explode``, so that no downstream filter or projection can make Spark evaluate it twice.
    """
    name = unique_column_name(df, "fields")
    staged = df.withColumn(name, F.explode(F.array(struct)))
    return staged.withColumns(
        {field: F.col(name)[field] for field in staged.schema[name].dataType.names}
    ).drop(name)
