"""Scratch storage in the cluster's shared directory, for intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.runtime.files import join_path, create_temp_dir, remove_owned_dir
from riskframe.runtime.session import session_settings

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be accessible to all executors.

    If none is configured, fall back to a temporary directory in local mode and raise otherwise.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="riskframe-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return join_path(
        get_shared_dir(spark), f"riskframe-{app_id}", f"{prefix}-{uuid.uuid4().hex}"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory under the shared directory. This run owns it and deletes it on application exit."""
    return create_temp_dir(spark, new_shared_path(spark, "scratch"))


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit. Tables in it must not be read afterwards."""
    scratch_dir = create_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        remove_owned_dir(spark, scratch_dir)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates the lineage and pins sampled results, so executor loss can't change the
    rows. It also gives Spark accurate size statistics, so the table is broadcast only if it is small.
    The table is retained until the application exits or, if ``scratch_dir`` is given, until that is deleted.
    """
    path = join_path(
        scratch_dir or create_scratch_dir(df.sparkSession), f"table-{uuid.uuid4().hex}"
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_step(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Like ``materialize``, but delete the step's shuffle files immediately instead of on garbage collection.

    Peak disk usage for a chain of large steps is then that of the largest step, not the sum of all steps.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, scratch_dir)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which each query's shuffle files are deleted as soon as it finishes."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as model coefficients, that needs no Python workers to read."""
    struct = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
