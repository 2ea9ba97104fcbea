"""Parse whole CSV files with headers from binary content, allowing for mixed schemas and corrupt files.

Spark's CSV reader applies one schema to all files and fails the job on a corrupt one. Here each file is validated
independently and keeps its own header. The input has one row per file, with a key, ``file_name`` and
``content``, which is gzip-compressed if the name ends in ``.gz``. Each task decompresses and parses a file as a
stream, so it holds only the raw bytes and one batch of records in memory.

Files must be UTF-8, with or without a byte order mark. Records are terminated by LF, CRLF or CR. A value that starts
with a double quote extends to its closing quote, and embedded quotes are escaped by doubling. Lines containing only
spaces and tabs are skipped.
"""

import csv
import gzip
import io
import itertools
import zlib
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.runtime.shipping import distribute_library
from riskframe.sources.csv_files import TYPES_BY_WIDTH, type_width

# Missing-value tokens written by spreadsheets, databases and DataFrame libraries.
COMMON_MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_RECORDS_PER_BATCH = 2000
_MAX_VALUE_LENGTH = 2**31 - 1


class _UnreadableFileError(Exception):
    """Raised when a file can't be parsed. The message is the file's error status."""


def audit_files(files_df: DataFrame, key: str) -> DataFrame:
    """Return each file's ``status`` and, if it is 'readable', its ``header`` and data record count ``n_records``.

    For unreadable files, the status is the first error found: 'no_content', 'broken_archive', 'not_utf8',
    'no_header', 'unclosed_quote' or 'too_many_values'.
    """

    def audit_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result_type = pa.struct(
            {
                "status": pa.string(),
                "header": pa.list_(pa.string()),
                "n_records": pa.int64(),
            }
        )
        for batch in batches:
            results = pa.array(
                [_audit_file(*file) for _, file in _iter_files(batch)], result_type
            )
            yield pa.record_batch(
                [*batch.columns[:2], *results.flatten()],
                [key, "file_name", *result_type.names],
            )

    df = _select_udf_inputs(files_df, key)
    return df.mapInArrow(
        audit_batches,
        f"{df.schema[:2].toDDL()}, status string, header array<string>, n_records bigint",
    )


def read_records(
    files_df: DataFrame, key: str, missing_tokens: Sequence[str] = COMMON_MISSING_TOKENS
) -> DataFrame:
    """Parse readable files into one row per record: the key, ``header``, 1-based ``record_no`` and string ``values``.

    ``values`` has one entry per header column. ``missing_tokens`` become null, and short records are padded with nulls.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_key, file in itertools.chain.from_iterable(map(_iter_files, batches)):
            # The last record may be malformed, so validate the entire file before emitting any records.
            _, header, _ = _audit_file(*file)
            for chunk in itertools.batched(
                enumerate(_iter_records(*file) if header else ()), _RECORDS_PER_BATCH
            ):
                record_numbers, values = zip(*chunk)
                columns = [
                    pa.repeat(file_key, len(chunk)),
                    pa.repeat(header, len(chunk)),
                    record_numbers,
                    values,
                ]
                yield pa.record_batch(columns, [key, "header", "record_no", "values"])

    df = _select_udf_inputs(files_df, key)
    schema = f"{df.schema[:1].toDDL()}, header array<string>, record_no bigint, values array<string>"
    normalized_values = F.zip_with(
        "header", "values", lambda _, value: F.when(~value.isin(*missing_tokens), value)
    )
    return (
        df.mapInArrow(parse_batches, schema)
        .filter("record_no > 0")
        .withColumn("values", normalized_values)
    )


def with_layout(df: DataFrame) -> DataFrame:
    """Add a ``layout`` identifier column: the MD5 hash of ``header``, or null if there is no header."""
    return df.withColumn("layout", F.md5(F.to_json("header")))


def profile_layouts(records_df: DataFrame) -> DataFrame:
    """Return the column name, narrowest type and counts for each ``position`` of each ``layout`` that has records.

    Types are inferred as in ``read_csv``, across all records of a layout, so one value in one file can widen a type.
    """
    cells_df = with_layout(records_df).selectExpr(
        "header", "layout", "posexplode(values) AS (place, value)"
    )
    column_stats_df = cells_df.groupBy(
        "layout", "place", F.expr("header[place] AS column_name")
    ).agg(
        F.count("*").alias("n_records"),
        F.count("value").alias("n_values"),
        type_width("value").alias("width"),
    )
    return column_stats_df.select(
        "layout",
        (F.col("place") + 1).alias("position"),
        "column_name",
        F.get(
            F.lit([data_type.simpleString() for data_type in TYPES_BY_WIDTH]), "width"
        ).alias("data_type"),
        "n_records",
        (F.col("n_records") - F.col("n_values")).alias("n_missing"),
    )


def _select_udf_inputs(files_df: DataFrame, key: str) -> DataFrame:
    distribute_library(files_df.sparkSession)
    return files_df.select(key, "file_name", "content")


def _iter_files(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, tuple[str, bytes | None]]]:
    return (
        (key, (name.as_py() or "", content.as_py()))
        for key, name, content in zip(*batch.columns)
    )


def _audit_file(
    name: str, content: bytes | None
) -> tuple[str, list[str] | None, int | None]:
    try:
        records = _iter_records(name, content)
        if (header := next(records, None)) is None:
            return "no_header", None, None
        n_records = 0
        for n_records, values in enumerate(records, start=1):
            if len(values) > len(header):
                return "too_many_values", None, None
    except _UnreadableFileError as error:
        return str(error), None, None
    return "readable", header, n_records


def _iter_records(name: str, content: bytes | None) -> Iterator[list[str]]:
    """Yield all records of a file, starting with the header."""
    if content is None:
        raise _UnreadableFileError("no_content")
    byte_stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if name.endswith(".gz")
        else io.BytesIO(content)
    )
    last_line = None

    def iter_lines() -> Iterator[str]:
        nonlocal last_line
        for last_line in io.TextIOWrapper(byte_stream, "utf-8-sig", newline=""):
            yield last_line
        last_line = None

    csv.field_size_limit(_MAX_VALUE_LENGTH)
    try:
        for values in csv.reader(iter_lines()):
            # The parser only reaches EOF mid-record if a quote is unclosed.
            if last_line is None:
                raise _UnreadableFileError("unclosed_quote")
            if last_line.strip(" \t\r\n"):
                yield values
    except UnicodeDecodeError as error:
        raise _UnreadableFileError("not_utf8") from error
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise _UnreadableFileError("broken_archive") from error
