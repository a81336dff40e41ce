"""Partition overwrites and high-water marks for incremental loads."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from cartlake.session import create_summary_df
from cartlake.sources import storage
from cartlake.sources.standby import successor_of

Partitions = Collection[str | None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_READY_MARKER = "_READY"


def in_partitions(column: str, partitions: Partitions) -> Column:
    """Return a predicate that matches the given partition values, including null if listed."""
    is_listed = col(column).isin([value for value in partitions if value is not None])
    return is_listed | col(column).isNull() if None in partitions else is_listed


@dataclass(frozen=True)
class PartitionedTable:
    """A file-based table partitioned by a short string such as a month. Assumes a single writer."""

    spark: SparkSession
    path: str
    columns: StructType
    partition_by: str
    format: str = "parquet"

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table or the given partitions; the result is empty before the first write."""
        if not storage.exists(self.spark, self.path):
            return create_summary_df(self.spark, [], self.columns.toDDL())
        df = self.spark.read.load(self.path, self.format, self.columns).select(
            self.columns.names
        )
        if partitions is None:
            return df
        return df.where(in_partitions(self.partition_by, partitions))

    def in_even_files(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column; AQE splits large partitions across tasks."""
        return df.hint("rebalance", self.partition_by)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        with successor_of(self.spark, self.path) as staging_path:
            self._write(self.in_even_files(df), staging_path)

    def replace(
        self, partitions: Partitions, df: DataFrame, rebalance: bool = True
    ) -> int:
        """Overwrite ``partitions`` with ``df`` and return the number of rows written.

        Listed partitions with no new rows are emptied. ``df`` may read from the partitions being
        replaced: it is written once to a staging folder and then moved into place. If the move is
        interrupted, ``recover`` completes it.
        """
        staging_folders = [
            f"{self._standby}/{self._folder_name(value)}" for value in partitions
        ]
        observation = Observation()
        output_df = self.in_even_files(df) if rebalance else df
        self.recover()
        self._write(
            output_df.observe(observation, count("*").alias("rows")), self._standby
        )
        empty_df = df.drop(self.partition_by).where(lit(False))
        for folder in staging_folders:
            if not storage.exists(self.spark, folder):
                empty_df.write.save(folder, self.format)
        storage.create_text_file(self.spark, f"{self._standby}/{_READY_MARKER}")
        self.recover()
        return observation.get["rows"]

    def recover(self) -> None:
        """Commit any staged partitions that are marked ready. Writers call this before reading."""
        staged_names = storage.list_folder(self.spark, self._standby)
        if _READY_MARKER not in staged_names:
            return
        for name in (
            name for name in staged_names if name.startswith(f"{self.partition_by}=")
        ):
            if storage.exists(self.spark, f"{self.path}/{name}"):
                storage.move(
                    self.spark, f"{self.path}/{name}", f"{self._standby}/before/{name}"
                )
            storage.move(self.spark, f"{self._standby}/{name}", f"{self.path}/{name}")

    @property
    def _standby(self) -> str:
        """The staging folder, which also retains replaced partitions until the next write."""
        return f"{self.path}/_standby"

    def _folder_name(self, partition: str | None) -> str:
        """Return a partition's folder name, rejecting values that could resolve to another path."""
        value = NULL_PARTITION if partition is None else partition
        if not re.fullmatch(r"[\w+-]+", value):
            raise ValueError(f"{value!r} cannot be the label of a partition")
        return f"{self.partition_by}={value}"

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.save(
            folder,
            self.format,
            "overwrite",
            self.partition_by,
            partitionOverwriteMode="static",
        )


@dataclass(frozen=True)
class HighWaterMark:
    """A persisted, monotonically increasing timestamp.

    Each update adds an empty file named after the timestamp, so a crash cannot leave a partial one.
    """

    spark: SparkSession
    folder: str

    def read(self) -> datetime | None:
        """Return the latest stored timestamp, or None if there is none."""
        names = storage.list_folder(self.spark, self.folder)
        return max(map(datetime.fromisoformat, names), default=None)

    def advance(self, timestamp: datetime) -> datetime:
        """Advance the high-water mark to ``timestamp`` if that is later, and return its value."""
        current = self.read()
        if current is not None and current >= timestamp:
            return current
        name = (
            timestamp.isoformat(timespec="microseconds")
            .replace("-", "")
            .replace(":", "")
        )
        storage.create_text_file(self.spark, f"{self.folder}/{name}")
        return timestamp
