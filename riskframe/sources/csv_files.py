"""Read CSV files with headers, either as a typed DataFrame or as numbered lines for strict validation."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from riskframe.functions.columns import as_column, quoted
from riskframe.operators.cleaning import (
    cast_columns,
    rename_by_position,
    require_columns,
)
from riskframe.operators.running import running_totals
from riskframe.runtime.workspace import materialize
from riskframe.sources.numeric_csv import (
    DECIMAL_NUMBER,
    MISSING_TOKENS,
    fits_bigint,
    parse_number,
)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
TYPES_BY_WIDTH = (LongType(), DoubleType(), StringType())

_QUOTED_VALUE_PREFIX = r'"(?:[^"]++|"")*+'
# Matches a line whose last value has an unclosed quote. Quotes inside an unquoted value are literal.
_UNCLOSED_QUOTE = rf'\A(?:[ \t]*+(?:{_QUOTED_VALUE_PREFIX}"|(?!"))[^,]*+,)*+[ \t]*+{_QUOTED_VALUE_PREFIX}\z'


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV files with headers into a typed DataFrame, treating ``missing_tokens`` as null.

    If given, ``schema`` renames and casts the columns by position, and a value that can't be cast fails the job.
    Otherwise, an extra pass infers each column's type as the narrowest of bigint, double and string that
    fits all its values. Unlike Spark's schema inference, this doesn't infer string because of ``NA``.

    Quoted values may contain line breaks, so each file is read by a single task. For a few very large files,
    disable ``multi_line`` to split them across tasks; a validation pass then raises on any multiline value.
    """
    _require_input(spark, path)
    if not multi_line:
        _require_closed_quotes(spark, path)
    raw_df = spark.read.csv(
        path,
        header=True,
        multiLine=multi_line,
        escape='"',
        mode="FAILFAST",
        ignoreLeadingWhiteSpace=True,
        ignoreTrailingWhiteSpace=True,
    )
    raw_df = raw_df.select(
        [
            _null_if_missing(as_column(name), missing_tokens).alias(name)
            for name in raw_df.columns
        ]
    )
    if schema is None:
        return cast_columns(raw_df, _infer_types(raw_df))
    return rename_by_position(raw_df, schema.names).select(
        [_cast_or_raise(field) for field in schema]
    )


def type_width(column: str) -> Column:
    """Aggregate a string column to the ``TYPES_BY_WIDTH`` index of its narrowest type (double if all null)."""
    name = quoted(column)
    return F.expr(rf"""
        coalesce(max(CASE WHEN {name} IS NULL THEN NULL
                          WHEN {name} RLIKE r'\A[+-]?[0-9]++\z' AND try_cast({name} AS BIGINT) IS NOT NULL THEN 0
                          WHEN {name} RLIKE r'\A(?:{DECIMAL_NUMBER}|[+-]?(?i:inf(?:inity)?))\z' THEN 1
                          ELSE 2 END), 1)
    """)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries as one row per line, with ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``path`` is a text file, directory or glob. If it ends in ``.parquet``, it is read as a table
    that already has these columns.
    """
    _require_input(spark, path)
    if not path.rstrip("/").endswith(".parquet"):
        return _read_numbered_lines(spark, path)
    try:
        lines_df = spark.read.parquet(path)
    except (Py4JJavaError, PySparkException) as error:
        raise OSError(f"{path} can't be read as a Parquet table of lines") from error
    require_columns(lines_df, LINE_COLUMNS)
    return lines_df.select(*LINE_COLUMNS)


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of text files without sorting them or reading a large file in a single task.

    Spark reads a file in splits and preserves line order within each split. Per-split line counts give
    each split's offset, so the lines themselves are never materialized. ``line_id`` is consecutive across files
    in path order. If Spark later splits the files differently, the job fails instead of misnumbering lines.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("encoded_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("block_bytes"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line_text"),
    )
    keys = ["path", "block", "block_bytes"]
    counts_df = materialize(
        lines_df.groupBy(keys).agg(
            F.count("*").alias("n"), F.min("serial").alias("first_serial")
        )
    )
    file_offset = F.min("n_before").over(Window.partitionBy("path"))
    offsets_df = running_totals(counts_df, [], ["path", "block"], ["n"]).select(
        *counts_df.columns,
        "n_before",
        (F.col("n_before") - file_offset).alias("n_before_in_file"),
    )
    split_line_no = F.col("serial") - F.col("first_serial") + 1
    split_error = F.raise_error(
        f"The files at {path} were cut into other blocks than when their lines were counted"
    )
    return (
        lines_df.join(materialize(offsets_df), keys, "left")
        .withColumn(
            "in_block",
            F.when(split_line_no.between(1, F.col("n")), split_line_no).otherwise(
                split_error
            ),
        )
        .selectExpr(
            "n_before + in_block AS line_id",
            "url_decode(replace(encoded_name, '+', '%2B')) AS file_name",
            "n_before_in_file + in_block AS line_no",
            "line_text",
        )
    )


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    line = F.col("value")
    unclosed_df = spark.read.text(path).filter(
        line.contains('"') & line.rlike(_UNCLOSED_QUOTE)
    )
    if invalid_row := unclosed_df.select("_metadata.file_path").first():
        raise ValueError(
            f"A line of {invalid_row.file_path} ends inside a quoted value; read it with multi_line"
        )


def _require_input(spark: SparkSession, path: str) -> None:
    not_found_error = FileNotFoundError(f"No input files at {path}")
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException as error:
        raise not_found_error from error
    if not files:
        raise not_found_error


def _null_if_missing(column: Column, missing_tokens: Sequence[str]) -> Column:
    return F.when(~column.isin(*missing_tokens), column)


def _infer_types(raw_df: DataFrame) -> dict[str, DataType]:
    widths = raw_df.agg(*map(type_width, raw_df.columns)).first()
    return {name: TYPES_BY_WIDTH[width] for name, width in zip(raw_df.columns, widths)}


def _cast_or_raise(field: StructField) -> Column:
    raw_value = as_column(field.name)
    value = raw_value.try_cast(field.dataType)
    if isinstance(field.dataType, LongType):
        # Integers may also be written as 5e+05 or 2.0. The lambda keeps this rare path out of codegen.
        fallback = F.expr(rf"""
            transform(array({quoted(field.name)}), text -> CASE WHEN text RLIKE r'\A{DECIMAL_NUMBER}\z'
                THEN IF({fits_bigint("text")}, {parse_number("text", field.dataType)}, NULL) END)[0]
        """)
        value = F.coalesce(value, fallback)
    error_message = F.concat(
        F.lit(f"Not a {field.dataType.simpleString()} in column {field.name}: "),
        raw_value,
    )
    return F.when(
        raw_value.isNotNull(), F.coalesce(value, F.raise_error(error_message))
    ).alias(field.name)
