"""Base class for streaming jobs, which store an output table and a checkpoint side by side."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cartlake.session import overridden, create_summary_df
from cartlake.sources import storage
from cartlake.sources.standby import successor_of

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """Maintains ``<folder>/table`` and resumes from the folder's checkpoint when restarted."""

    inputs: tuple[str, ...]
    """The source tables whose streams are passed to ``start``, in order."""

    stored_inputs: tuple[str, ...] = ()
    """The static lake tables passed to the constructor after ``folder``."""

    columns: str
    """The DDL schema of the output table, as exposed to readers."""

    format = "parquet"
    """The file format of the output table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.path = f"{folder}/table"

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggered at the interval ``every``, such as "5 minutes".

        Without ``every``, the query processes all available data and stops.

        ``partitions`` overrides the session's number of shuffle partitions. A stateful job keeps
        the partition count from its first run and commits every state partition in every batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        shuffle_settings = (
            {"spark.sql.shuffle.partitions": str(partitions)} if partitions else {}
        )
        writer = self._writer(*streams).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with overridden(self.spark, _STATE_SETTINGS | shuffle_settings):
            return writer.trigger(**trigger).start()

    def read(self) -> DataFrame:
        """Read the table as of the last completed batch; empty if no batch has completed."""
        if not storage.exists(self.spark, self.path):
            return create_summary_df(self.spark, [], self.columns)
        schema = StructType.fromDDL(self.columns)
        return self.spark.read.load(self.path, self.format, schema).select(schema.names)

    @abstractmethod
    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def _overwrite(self, df: DataFrame) -> None:
        with successor_of(self.spark, self.path) as staging_path:
            df.write.save(staging_path, self.format, "overwrite")
