"""Batch and streaming readers for source tables delivered as Parquet files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartlake.settings import get_source_name
from cartlake.sources import storage
from cartlake.sources.schemas import SCHEMAS


class TableSource(Protocol):
    """Interface for reading tables by name from a folder, a database or a lake layer."""

    def has(self, table: str) -> bool:
        """Return whether the table exists."""

    def read(self, table: str) -> DataFrame:
        """Read the named table."""


class MissingSourceTable(LookupError):
    """Raised when an optional table is absent from the source in this run."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that holds each source table as ``<table>.parquet``.

    Spark reads missing columns as nulls. With ``check_columns``, the schema of one file is checked
    first, and a column that the source has dropped or renamed raises an error.
    """

    spark: SparkSession
    folder: str
    check_columns: bool = False

    def has(self, table: str) -> bool:
        """Return whether the table exists in the folder."""
        return storage.exists(self.spark, self._path(table))

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        schema, path = SCHEMAS[table], self._path(table)
        if self.check_columns:
            file_columns = self.spark.read.parquet(path).columns
            if missing := [name for name in schema.columns if name not in file_columns]:
                raise ValueError(f"{path} lacks {', '.join(missing)}")
        return self.spark.read.schema(schema.ddl).parquet(path)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{get_source_name(self.spark, table)}.parquet"


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream a table from the Parquet files that land in ``folder`` or its subfolders."""
    return (
        spark.readStream.schema(SCHEMAS[table].ddl)
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        .parquet(folder)
    )
