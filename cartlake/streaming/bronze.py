"""Streaming ingestion of landed files into the bronze layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import convert_timezone, current_timestamp, date_format, lit
from pyspark.sql.streaming import DataStreamWriter

from cartlake.plans.layers import with_control_columns
from cartlake.sources import storage
from cartlake.sources.lake import Layer
from cartlake.sources.schemas import SCHEMAS
from cartlake.streaming.job import StreamJob


class BronzeAppend(StreamJob):
    """Appends a source table's rows, with control columns, to bronze exactly once.

    The file sink records each committed batch's files in its metadata log. Readers list files from
    that log, so output from an interrupted batch is never visible.
    """

    def __init__(self, bronze: Layer, table: str):
        super().__init__(bronze.spark, bronze.path(f"_streams/{table}"))
        self.bronze, self.table = bronze, table
        self.path = bronze.path(table)
        self.format = bronze.format
        self.inputs = (table,)
        self.columns = (
            f"{SCHEMAS[table].ddl},"
            " _bronze_ingested_at timestamp, _bronze_source string, _bronze_batch_id string"
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        if storage.exists(self.spark, f"{self.path}/_SUCCESS"):
            raise ValueError(
                f"{self.path} holds a full load, which the stream's log would hide"
            )
        # In a stream, current_timestamp() is the batch start time, which is stable across replays.
        batch_start = convert_timezone(None, lit("UTC"), current_timestamp())
        batch_id = date_format(batch_start, "yyyyMMdd_HHmmss_SSS")
        bronze_df = with_control_columns(source_df, self.table, batch_id)
        storage.create_folder(self.spark, self.path)
        self.bronze.register(self.table, bronze_df.schema)
        return bronze_df.writeStream.format(self.format).option("path", self.path)
