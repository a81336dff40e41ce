"""Staged table overwrites that leave the existing table intact if the write fails."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cartlake.sources import storage


@contextmanager
def successor_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder to overwrite, and swap it with ``path`` if the block succeeds.

    The previous version stays in the staging folder for rollback until the next write.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    staging_path = f"{parent}/_standby/{name}"
    swap_path = f"{parent}/_standby/{name}.leaving"
    if storage.exists(spark, swap_path):
        # Recover from an earlier run that was interrupted between two of the moves below.
        storage.move(
            spark, swap_path, staging_path if storage.exists(spark, path) else path
        )

    yield staging_path

    if storage.exists(spark, path):
        for source, target in (
            (path, swap_path),
            (staging_path, path),
            (swap_path, staging_path),
        ):
            storage.move(spark, source, target)
    else:
        storage.move(spark, staging_path, path)
