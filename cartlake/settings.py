"""Deployment-specific Spark configuration keys, set with ``--conf``."""

from pyspark.sql import SparkSession

# The table format of the lake's layers: any format on the classpath. Defaults to Parquet.
FORMAT = "spark.cartlake.format"

# The catalog schema in which the lake's tables are registered. Defaults to the current schema.
SCHEMA = "spark.cartlake.schema"

# The partition column for silver and gold tables that contain it. Unpartitioned by default.
PARTITION_BY = "spark.cartlake.partitionBy"

# A table's name in the source database and in file names. Defaults to its name in the lake.
SOURCE_NAME = "spark.cartlake.sourceName.{table}"


def get_source_name(spark: SparkSession, table: str) -> str:
    """Return the table's name in the source system."""
    return spark.conf.get(SOURCE_NAME.format(table=table), table)
