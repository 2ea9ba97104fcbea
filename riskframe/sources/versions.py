"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to a new subdirectory ``v<number>-<attempt>`` and is committed only once its ``_SUCCESS``
marker exists. Versions are never renamed or overwritten, so a job can safely fail at any point, even
on an object store: readers still get the last committed version. Assumes a single writer at a time.
"""

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskframe.runtime.files import (
    join_path,
    glob_paths,
    remove_owned_dir,
    require_literal_path,
    touch,
)
from riskframe.runtime.workspace import new_shared_path

SUCCESS_MARKER = "_SUCCESS"
_COMPLETE_VERSION = re.compile(
    rf"(?P<folder>.*/v(?P<number>\d+)-[0-9a-f]+)/{SUCCESS_MARKER}"
)


@dataclass(frozen=True)
class VersionedFolder:
    """A directory containing the numbered versions of one output."""

    spark: SparkSession
    root: str
    _made_here: dict[str, int] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        require_literal_path(self.root)

    def versions(self) -> dict[int, str]:
        """Map each committed version number to its directory. Repeated writes of a version are deduplicated."""
        markers = glob_paths(self.spark, join_path(self.root, "v*", SUCCESS_MARKER))
        matches = filter(None, map(_COMPLETE_VERSION.fullmatch, markers))
        return {int(match["number"]): match["folder"] for match in matches}

    def latest(self) -> str:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"No complete output under {self.root}")
        return versions[max(versions)]

    def publish(
        self, write_fn: Callable[[str], None], number: int | None = None
    ) -> str:
        """Write a new version with ``write_fn``, commit it and return its directory.

        ``number`` defaults to the next version number. Streaming jobs pass their batch ID, so that a
        batch replayed after a restart isn't duplicated.
        """
        if number is None:
            number = max(self.versions(), default=-1) + 1
        version_dir = join_path(self.root, f"v{number:08d}-{uuid.uuid4().hex[:12]}")
        write_fn(version_dir)
        touch(self.spark, join_path(version_dir, SUCCESS_MARKER))
        self._made_here[version_dir] = number
        return version_dir

    def retire_before(self, number: int) -> None:
        """Delete versions older than ``number`` that this instance published. Versions from other runs are kept."""
        for version_dir in [
            path for path, version in self._made_here.items() if version < number
        ]:
            remove_owned_dir(self.spark, version_dir)
            del self._made_here[version_dir]

    def publish_once(self, write_fn: Callable[[str], None]) -> str:
        """Return the latest version's directory, publishing with ``write_fn`` only if no version exists."""
        return self.latest() if self.versions() else self.publish(write_fn, number=0)

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Publish ``df`` as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(df.write.parquet, number)
        )

    def write_once(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table, creating it with ``build_fn`` only if no committed version exists."""
        return self.read() if self.versions() else self.write(build_fn(), number=0)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.spark.read.parquet(self.latest())


class AppendOnlyTable:
    """An append-only table that stores each batch as a version and reads the union of all versions."""

    def __init__(self, spark: SparkSession, root: str):
        self._batches = VersionedFolder(spark, join_path(root, "batches"))

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and read it back. Replaying a ``batch_id`` is idempotent."""
        return self._batches.write(df, batch_id)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all committed batches. ``schema`` is required only if there may be no batches yet."""
        return self._batches.spark.read.load(
            list(self._batches.versions().values()), "parquet", schema
        )


@dataclass(frozen=True)
class OutputFolder:
    """A directory containing the named outputs of one job."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        require_literal_path(self.root)

    def __getitem__(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, self.path(name))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return join_path(self.root, name)


def job_outputs(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> OutputFolder:
    """Return a job's outputs, rooted at ``output_dir`` or, if none is given, at a new path on shared storage."""
    return OutputFolder(
        spark, str(output_dir) if output_dir else new_shared_path(spark, job_name)
    )
