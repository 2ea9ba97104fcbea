"""Export tables for downstream consumers as Parquet or CSV with headers, and read them back losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskframe.functions.columns import as_column
from riskframe.runtime.files import join_path, write_text_atomic
from riskframe.sources.versions import VersionedFolder

# RFC 4180 quoting. Null is an empty field and an empty string is "", so no null token is reserved.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    # If unset, this defaults to NUL, which would then be dropped from strings that also contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
FILE_FORMATS = tuple(_OPTIONS)
MANIFEST = "CURRENT"


def export_table(df: DataFrame, path: str, file_format: str) -> str:
    """Write ``df`` as the latest version under ``path`` and return the version's directory.

    The export atomically replaces the previous one once it is complete: the manifest
    ``<path>/CURRENT`` is then updated to point to the subdirectory that consumers should read.
    """
    if (
        file_format == "csv"
        and len(df.columns) == 1
        and not df.filter(df[0].isNull()).isEmpty()
    ):
        raise ValueError(
            "A null in a table of one column would be a blank CSV line, which readers skip"
        )
    writer = df.write.format(file_format).options(**_get_format_options(file_format))
    version_dir = VersionedFolder(df.sparkSession, path).publish(writer.save)
    write_text_atomic(
        df.sparkSession, join_path(path, MANIFEST), version_dir.rpartition("/")[2]
    )
    return version_dir


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the latest export under ``path``."""
    reader = (
        spark.read.format(file_format)
        .options(**_get_format_options(file_format))
        .schema(schema)
    )
    version_dir = VersionedFolder(spark, path).latest()
    if file_format != "csv":
        return reader.load(version_dir)
    # Spark's CSV reader parses "" as null, so use a unique sentinel to preserve empty strings.
    sentinel = uuid.uuid4().hex
    df = reader.options(emptyValue=sentinel, mode="FAILFAST").load(version_dir)
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: F.when(as_column(name) == sentinel, "").otherwise(as_column(name))
            for name in string_columns
        }
    )


def _get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in _OPTIONS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {FILE_FORMATS}"
        )
    return _OPTIONS[file_format]
