"""Distributes this package to the executors so that Python tasks can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from cartlake.sources import storage
from cartlake.sources.scratch import create_scratch_folder

_LOCK = threading.Lock()
_SHIPPED_APP_IDS: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and make it importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _LOCK:
        # If the package is not a directory, it came from an archive that Spark already distributed.
        if sc.applicationId in _SHIPPED_APP_IDS or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for file in package_dir.rglob("*.py"):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-tasks.zip"
        storage.create_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _SHIPPED_APP_IDS.add(sc.applicationId)
