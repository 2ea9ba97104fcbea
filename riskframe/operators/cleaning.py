"""Select, rename and cast columns, and filter out invalid rows."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from riskframe.functions.columns import as_column, quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"Missing columns: {', '.join(missing_cols)}")


def drop_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Drop columns by zero-based position, even if their names are empty or duplicated."""
    names = df.columns
    if not all(0 <= position < len(names) for position in positions):
        raise ValueError(
            f"Positions {list(positions)} aren't all among the table's {len(names)} columns"
        )
    indexed_df = df.toDF(*map(str, range(len(names)))).drop(*map(str, positions))
    return indexed_df.toDF(
        *(name for position, name in enumerate(names) if position not in positions)
    )


def rename_by_position(
    df: DataFrame, new_names: Sequence[str], keep: Collection[str] = ()
) -> DataFrame:
    """Rename all columns by position, skipping those in ``keep``.

    Raises a ``ValueError`` if the number of names is wrong, since that indicates a schema change.
    """
    cols_to_rename = [name for name in df.columns if name not in keep]
    if len(new_names) != len(cols_to_rename):
        raise ValueError(
            f"Got {len(new_names)} names for {len(cols_to_rename)} columns"
        )
    name_iter = iter(new_names)
    output_cols = [name if name in keep else next(name_iter) for name in df.columns]
    if len(set(output_cols)) != len(output_cols):
        raise ValueError(f"Column names must differ: {output_cols}")
    return df.toDF(*output_cols)


def select_features(df: DataFrame, exclude: Collection[str]) -> DataFrame:
    """Select all columns except ``exclude``, in order. Unknown names raise, so a typo can't cause data leakage."""
    require_columns(df, exclude)
    return df.drop(*exclude)


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the given columns, preserving column order."""
    require_columns(df, types)
    return df.withColumns(
        {name: as_column(name).cast(data_type) for name, data_type in types.items()}
    )


def has_known_codes(unknown_codes: Mapping[str, Collection]) -> Column:
    """Return a predicate that is true if no listed column is null or holds one of its 'unknown' codes."""
    condition = F.lit(True)
    for name, codes in unknown_codes.items():
        column = as_column(name)
        condition &= column.isNotNull() & ~column.isin(*codes)
    return condition


def is_complete(
    df: DataFrame, columns: Iterable[str] | None = None, finite: bool = False
) -> Column:
    """Return a non-null predicate that is true if no column is null, NaN or, when ``finite`` is set, infinite."""
    schema = df.schema
    conditions = []
    for field in schema if columns is None else (schema[name] for name in columns):
        name = quoted(field.name)
        conditions.append(f"{name} IS NOT NULL")
        if isinstance(field.dataType, FloatType | DoubleType):
            conditions.append(
                f"abs({name}) < double('Infinity')" if finite else f"NOT isnan({name})"
            )
    return F.expr(" AND ".join(conditions) or "true")


def drop_unknown_codes(
    df: DataFrame, unknown_codes: Mapping[str, Collection]
) -> DataFrame:
    """Drop rows in which a listed column is null or holds an 'unknown' code."""
    return df.filter(has_known_codes(unknown_codes))


def drop_missing(
    df: DataFrame, columns: Iterable[str] | None = None, finite: bool = False
) -> DataFrame:
    """Drop rows with a null or NaN in ``columns`` (default: all). With ``finite``, also drop rows with infinities."""
    return df.filter(is_complete(df, columns, finite))
