"""Make the library importable in the executors' Python workers, whether or not it is installed there."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from riskframe.runtime.files import join_path, write_bytes
from riskframe.runtime.workspace import create_scratch_dir

_ARCHIVE_NAME = "riskframe-workers.zip"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Distribute the library source to all current and future executors, once per application.

    The zip archive is written to shared storage. This is a no-op if the library already runs from an
    archive, as with ``--py-files``, since Spark has already distributed it.
    """
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not _PACKAGE_DIR.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        archive_path = join_path(create_scratch_dir(spark), _ARCHIVE_NAME)
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
