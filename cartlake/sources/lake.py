"""Data lake layers, with each table stored in its own folder and registered in the catalog."""

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp
from pyspark.sql.types import StructType

from cartlake import settings
from cartlake.sources import storage
from cartlake.sources.partitioned import NULL_PARTITION, PartitionedTable, Partitions
from cartlake.sources.scratch import new_scratch_path
from cartlake.sources.standby import successor_of


@dataclass(frozen=True)
class Layer:
    """Tables stored at ``<folder>/<table>`` and registered as ``[<schema>.]<name>_<table>``.

    Tables that contain the ``partition_by`` column are partitioned by it.
    """

    spark: SparkSession
    name: str
    folder: str
    format: str = "parquet"
    schema: str | None = None
    partition_by: str | None = None

    @property
    def stamp(self) -> str:
        """The name of the audit column that holds this layer's processing timestamp."""
        return f"_{self.name}_processed_at"

    def stamped(self, df: DataFrame) -> DataFrame:
        """Add the ``stamp`` audit column with the current timestamp."""
        return df.withColumn(self.stamp, current_timestamp())

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder.rstrip('/')}/{table}"

    def catalog_name(self, table: str) -> str:
        """Return the table's name in the catalog."""
        prefix = f"{self.schema}." if self.schema else ""
        return f"{prefix}{self.name}_{table}"

    def exists(self) -> bool:
        """Return whether the layer's folder exists."""
        return storage.exists(self.spark, self.folder)

    def has(self, table: str) -> bool:
        """Return whether the table has data files, ignoring leftovers from incomplete writes."""
        return storage.has_glob_match(self.spark, self.path(table), "[!_.]*")

    def read_stored(self, table: str) -> DataFrame:
        """Read a table from storage, including its audit columns."""
        return self._load(self.path(table))

    def read_registered(self, table: str) -> DataFrame:
        """Read a table through the catalog."""
        return self.spark.table(self.catalog_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a table without this layer's audit columns, as input for the next layer."""
        df = self.read_stored(table)
        return df.drop(
            *[name for name in df.columns if name.startswith(f"_{self.name}_")]
        )

    def replace(
        self,
        table: str,
        df: DataFrame,
        validate: Callable[[DataFrame, int], None] | None = None,
    ) -> int:
        """Overwrite a table's data, schema and catalog entry; return the observed row count.

        Readers see the old table until the new one is complete and has passed ``validate``, which
        receives the staged data and its row count. If either step fails, the old table remains.
        """
        partition_by = self.partition_by if self.partition_by in df.columns else None
        with successor_of(self.spark, self.path(table)) as staging_path:
            row_count = self._write(df, staging_path, partition_by)
            if validate:
                validate(self._load(staging_path), row_count)
        self.register(table, df.schema, partition_by)
        return row_count

    def partitioned(self, table: str) -> PartitionedTable:
        """Prepare a table for partition overwrites, completing any interrupted overwrite first."""
        target = PartitionedTable(
            self.spark, self.path(table), StructType(), self.partition_by, self.format
        )
        target.recover()
        if not storage.has_glob_match(
            self.spark, self.path(table), f"{self.partition_by}=*"
        ):
            self.replace(table, self.read_stored(table))
        return replace(target, columns=self.read_stored(table).schema)

    def replace_partitions(
        self, table: str, partitions: Partitions, df: DataFrame, rebalance: bool = True
    ) -> int:
        """Overwrite the given partitions, leaving the files of other partitions untouched."""
        target = self.partitioned(table)
        row_count = target.replace(
            partitions, df.select(target.columns.names), rebalance
        )
        self.register(table, target.columns, self.partition_by)
        return row_count

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        df.write.format(self.format).mode("append").save(self.path(table))
        self.register(table, df.schema)

    def register(
        self, table: str, columns: StructType, partition_by: str | None = None
    ) -> None:
        """Register a table's folder in the catalog as an external table.

        A matching entry is only refreshed, so its name always resolves and it keeps its
        comments and properties.
        """
        self._create_schema()
        sql_args = {"name": self.catalog_name(table), "folder": self._location(table)}
        if self._entry_fits(table, columns, partition_by):
            self.spark.catalog.refreshTable(sql_args["name"])
        else:
            partition_clause = (
                f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
            )
            self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_args)
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:name) ({columns.toNullable().toDDL()})"
                f" USING {self.format} {partition_clause} LOCATION :folder",
                sql_args,
            )
        if partition_by:
            self.spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", sql_args)

    def _entry_fits(
        self, table: str, columns: StructType, partition_by: str | None
    ) -> bool:
        """Return whether the catalog entry matches in location, format, partitioning and schema."""
        name = self.catalog_name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        metadata_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        )
        metadata = json.loads(metadata_df.first()[0])
        expected_schema = StructType(
            sorted(columns, key=lambda field: field.name == partition_by)
        )
        return (
            metadata.get("location") == self._location(table)
            and metadata.get("provider") == self.format
            and metadata.get("partition_columns")
            == ([partition_by] if partition_by else None)
            and self.read_registered(table).schema.simpleString()
            == expected_schema.simpleString()
        )

    def _write(self, df: DataFrame, folder: str, partition_by: str | None) -> int:
        # Rebalancing avoids small files and splits large partitions across tasks.
        output_df = df.hint("rebalance", partition_by) if partition_by else df
        observation = Observation()
        writer = output_df.observe(observation, count("*").alias("rows")).write
        options = {"overwriteSchema": True, "partitionOverwriteMode": "static"}
        writer.save(folder, self.format, "overwrite", partition_by, **options)
        if partition_by and not observation.get["rows"]:
            # An empty partitioned write creates no data files, so add one to preserve the schema.
            empty_df = df.drop(partition_by).limit(0)
            empty_df.write.save(
                f"{folder}/{partition_by}={NULL_PARTITION}", self.format
            )
        return observation.get["rows"]

    def _load(self, folder: str) -> DataFrame:
        """Load a table, casting an all-null partition column (inferred as void) to string."""
        df = self.spark.read.load(folder, self.format)
        name, dtype = df.dtypes[-1]
        return df.withColumn(name, col(name).cast("string")) if dtype == "void" else df

    def _location(self, table: str) -> str:
        """Qualify the table's path, as the catalog resolves relative ones against its warehouse."""
        return storage.qualify_path(self.spark, self.path(table))

    def _create_schema(self) -> None:
        if self.schema:
            self.spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)", {"name": self.schema}
            )


@dataclass(frozen=True)
class Lake:
    """The layers under one root folder. ``partition_by`` applies to silver and gold."""

    spark: SparkSession
    folder: str
    format: str = "parquet"
    schema: str | None = None
    partition_by: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Self:
        """Return the lake at ``folder``, or at a new scratch path, using the session's settings."""
        return cls(
            spark,
            folder or new_scratch_path(spark, "lake"),
            spark.conf.get(settings.FORMAT, "parquet"),
            spark.conf.get(settings.SCHEMA, None),
            spark.conf.get(settings.PARTITION_BY, None),
        )

    def layer(self, name: str, partition_by: str | None = None) -> Layer:
        """Return the layer stored in the subfolder ``name``."""
        folder = f"{self.folder.rstrip('/')}/{name}"
        return Layer(self.spark, name, folder, self.format, self.schema, partition_by)

    @property
    def bronze(self) -> Layer:
        """Raw copies of the source tables."""
        return self.layer("bronze")

    @property
    def silver(self) -> Layer:
        """Cleaned dimensions and facts."""
        return self.layer("silver", self.partition_by)

    @property
    def gold(self) -> Layer:
        """The analytical marts."""
        return self.layer("gold", self.partition_by)

    @property
    def live(self) -> Layer:
        """Tables that incremental and streaming jobs keep current between daily runs."""
        return self.layer("live")

    @property
    def audit(self) -> Layer:
        """The log of all daily runs."""
        return self.layer("audit")

    @property
    def quarantine(self) -> Layer:
        """Records rejected during ingestion."""
        return self.layer("quarantine")
