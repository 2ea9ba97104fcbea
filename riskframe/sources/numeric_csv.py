"""Strict validation and parsing of numeric CSV lines.

Spark's CSV reader is lenient: it parses ``300d`` as 300, yet rejects ``2.0`` in an integer column and
can't report which value made a line malformed. This module validates each line against a declared schema of
``bigint`` and ``double`` columns, and either parses it in full or rejects it with a reason.

The input has one row per line, with at least ``line_no`` (1 is the header) and ``line_text``.
All logic uses per-row SQL expressions, so it needs no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

from riskframe.functions.columns import quoted
from riskframe.runtime.execution import with_pushdown_barrier

MISSING_TOKENS = ("", "NA", "NaN")
ERROR_COLUMNS = ("reason", "n_values", "bad_position")
DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_WHITE_SPACE = r" \t\r"
# Commas inside double quotes aren't delimiters, and an unclosed quote extends to the end of the line.
_VALUE_COUNT = """size(split(regexp_replace(line_text, r'"[^"]*+"?', ''), ','))"""
# The JVM doesn't JIT-compile methods over 8000 bytes, and parsing one value takes about 300 bytes of bytecode.
_VALUES_PER_METHOD = 16


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``verdict`` column: 'skipped' for headers and blank lines, otherwise 'accepted' or 'rejected'."""
    verdict = F.expr(f"""
        CASE WHEN line_no = 1 OR coalesce(btrim(line_text, '{_WHITE_SPACE}'), '') = '' THEN 'skipped'
             WHEN line_text RLIKE r'{_fast_path_pattern(schema)}' THEN 'accepted'
             WHEN {_VALUE_COUNT} <> {len(schema)} THEN 'rejected'
             WHEN {_first_bad_position(schema)} > 0 THEN 'rejected'
             ELSE 'accepted' END
    """)
    return with_pushdown_barrier(lines_df.withColumn("verdict", verdict))


def accepted_rows(
    validated_df: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Parse accepted lines, returning ``keep_columns`` followed by the schema's columns. Missing values become null."""
    return _with_parsed_values(
        validated_df.filter("verdict = 'accepted'"), schema, keep_columns
    )


def rejected_lines(
    validated_df: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Return the malformed lines with the error details needed to fix them upstream.

    ``reason`` is 'value_count' if ``n_values`` differs from the number of schema fields. Otherwise it is
    'bad_value', and ``bad_position`` is the 1-based position of the first value that is invalid for its column.
    """
    return _with_error_details(
        validated_df.filter("verdict = 'rejected'"), schema
    ).select(*keep_columns, *ERROR_COLUMNS)


def parse_validated_lines(
    validated_df: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`accepted_rows` and :func:`rejected_lines` in a single pass, distinguished by ``verdict``.

    Accepted rows have null error columns and rejected rows have null values. Only rejected rows keep ``line_text``.
    """
    data_lines_df = _with_error_details(
        validated_df.filter("verdict <> 'skipped'"), schema
    )
    parsed_df = _with_parsed_values(
        data_lines_df, schema, ["verdict", *keep_columns, "line_text", *ERROR_COLUMNS]
    )
    return parsed_df.withColumn(
        "line_text", F.expr("IF(verdict = 'rejected', line_text, NULL)")
    )


def parse_number(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the string expression ``expr``, which must be null, empty or a valid ``data_type`` value."""
    # Unlike double, decimal preserves all 19 digits of a bigint. The cast fails only on zeros such as 0e99.
    bigint_expr = f"coalesce(bigint(try_cast({expr} AS DECIMAL(19, 0))), 0)"
    return f"IF({expr} <> '', {bigint_expr if _is_long_type(data_type) else f'double({expr})'}, NULL)"


def fits_bigint(expr: str) -> str:
    """Build SQL that checks, without rounding, whether the decimal string ``expr`` is an integer in bigint range."""
    digits = rf"replace(regexp_extract({expr}, r'[0-9.]+', 0), '.', '')"
    trailing_zeros = f"length({digits}) - length(trim(TRAILING '0' FROM {digits}))"
    decimal_places = rf"length(regexp_extract({expr}, r'\.([0-9]*)', 1))"
    exponent = (
        rf"coalesce(double(nullif(regexp_extract({expr}, r'[eE](.*)', 1), '')), 0)"
    )
    return f"""
        CASE WHEN btrim({digits}, '0') = '' THEN true
             WHEN {trailing_zeros} + {exponent} < {decimal_places} OR abs(double({expr})) > 1e19 THEN false
             ELSE try_cast({expr} AS DECIMAL(20, 0)) BETWEEN {-(2**63)} AND {2**63 - 1} END
    """


def _with_parsed_values(
    validated_df: DataFrame, schema: StructType, keep_columns: Sequence[str]
) -> DataFrame:
    # In an accepted line, these characters only occur as padding, quotes or part of a missing-value token.
    strip_chars = _WHITE_SPACE + '"' + "".join(MISSING_TOKENS)
    tokens = f"IF(verdict = 'accepted', split(regexp_replace(line_text, r'[{strip_chars}]', ''), ','), NULL) AS _tokens"
    value_exprs = [
        f"{parse_number(f'get(_tokens, {index})', field.dataType)} AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    ]
    parsed_df = with_pushdown_barrier(validated_df.selectExpr(*keep_columns, tokens))
    for expr_batch in batched(value_exprs, _VALUES_PER_METHOD):
        parsed_df = with_pushdown_barrier(parsed_df.selectExpr("*", *expr_batch))
    return parsed_df.drop("_tokens")


def _with_error_details(validated_df: DataFrame, schema: StructType) -> DataFrame:
    counted_df = validated_df.withColumn(
        "n_values", F.expr(f"IF(verdict = 'rejected', {_VALUE_COUNT}, NULL)")
    )
    count_matches = F.col("n_values") == len(schema)
    return counted_df.withColumns(
        {
            "reason": F.when(count_matches, "bad_value").when(
                ~count_matches, "value_count"
            ),
            "bad_position": F.when(
                count_matches, F.expr(_first_bad_position(schema)).cast("int")
            ),
        }
    )


def _first_bad_position(schema: StructType) -> str:
    """Build SQL for the 1-based position of the line's first invalid value, or 0 if all are valid.

    Splitting on every comma is safe: a value with a quoted comma is itself invalid, so the
    values before the first invalid one contain no commas.
    """
    bigint_indices = ", ".join(
        str(index)
        for index, field in enumerate(schema)
        if _is_long_type(field.dataType)
    )
    missing_literals = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    values = rf"""transform(split(line_text, ','),
                            piece -> regexp_replace(btrim(piece, '{_WHITE_SPACE}'), r'(?s)\A"(.*)"\z', '$1'))"""
    is_valid = rf"""
        CASE WHEN value IN ({missing_literals}) THEN true
             WHEN value RLIKE r'\A-?[0-9]{{1,18}}\z' THEN true
             WHEN value NOT RLIKE r'\A{DECIMAL_NUMBER}\z' THEN false
             WHEN place IN ({bigint_indices or -1}) THEN {fits_bigint("value")}
             ELSE abs(double(value)) < double('Infinity') END
    """
    return f"array_position(transform({values}, (value, place) -> {is_valid}), false)"


def _fast_path_pattern(schema: StructType) -> str:
    """Build a regex for lines whose numbers are short and simple enough to need no range or integer check.

    Nearly all lines match it and skip per-value validation.
    """
    fraction_digits = [
        "0" if _is_long_type(field.dataType) else "[0-9]" for field in schema
    ]
    plain_patterns = [
        rf"-?+[0-9]{{1,18}}+(?:\.{digit}*+)?+" for digit in fraction_digits
    ]
    value_patterns = [
        f"(?:{'|'.join([pattern, *MISSING_TOKENS])})" for pattern in plain_patterns
    ]
    full_patterns = [
        f'[{_WHITE_SPACE}]*+(?:{pattern}|"{pattern}")[{_WHITE_SPACE}]*+'
        for pattern in value_patterns
    ]
    # The second alternative subsumes the first, but the first is the common case and matches three times as fast.
    return rf"\A(?:{','.join(plain_patterns)}\r?|{','.join(full_patterns)})\z"


def _is_long_type(data_type: DataType) -> bool:
    if not isinstance(data_type, LongType | DoubleType):
        raise TypeError(
            f"Numeric CSV columns are bigint or double, not {data_type.simpleString()}"
        )
    return isinstance(data_type, LongType)
