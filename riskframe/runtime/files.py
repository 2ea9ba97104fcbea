"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(base_dir: str, *segments: str) -> str:
    """Join path segments with slashes, leaving a URI scheme intact."""
    return "/".join([str(base_dir).rstrip("/"), *segments])


def require_literal_path(location: str) -> None:
    """Reject paths with glob characters, which Spark treats literally on write but as a pattern on read."""
    if glob_match := re.search(r"[\[\]{}*?\\]", location):
        raise ValueError(
            f"Spark reads {glob_match[0]} as part of a pattern; choose a path other than {location}"
        )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of all files and directories matching a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is an existing file rather than a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def write_text_atomic(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file. The write is atomic on file systems with atomic rename."""
    temp_location = f"{location}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_location, text.encode())
    hadoop, (file_system, target) = (
        spark._jvm.org.apache.hadoop.fs,
        _resolve_hadoop_path(spark, location),
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(hadoop.Path(temp_location), target, options)


def remove_owned_dir(spark: SparkSession, location: str) -> None:
    """Recursively delete a directory. Use only on directories the caller named and created in this run."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)


def create_temp_dir(spark: SparkSession, location: str) -> str:
    """Create a directory that is deleted on JVM exit. Fails if the path exists, to avoid deleting existing data."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
