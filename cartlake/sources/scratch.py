"""Intermediate tables in the shared checkpoint folder, where they survive executor loss."""

import tempfile
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartlake.sources.storage import ManagedFolder, create_folder

_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in the checkpoint folder."""
    return ManagedFolder(spark, get_checkpoint_folder(spark), f"cartlake-{label}").path


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), f"cartlake-{label}")
    create_folder(spark, folder.path)
    folder.remove_at_exit()
    return folder.path


def materialize(df: DataFrame, **write_options: int | str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back to truncate its lineage.

    Unlike ``checkpoint()``, the copy is columnar and gives later joins accurate size statistics.
    It is deleted by ``delete_materialized``, or else when the application exits.
    """
    spark = df.sparkSession
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), "cartlake-scratch")
    df.write.options(**write_options).parquet(folder.path)
    folder.remove_at_exit()
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    return materialized_df


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, object]:
    """Materialize a DataFrame and return it with an aggregate observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the files backing a ``materialize`` result, which must not be read afterwards."""
    _FOLDERS.pop(materialized_df).remove()
