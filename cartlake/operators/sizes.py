"""Estimate a DataFrame's input size from file statistics without running the query."""

from pyspark.sql import DataFrame

from cartlake.sources.scratch import materialize


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total input size of ``df``. Inputs of unknown size are treated as very large.

    This bounds the output of filters, aggregations and dimension joins. Spark's own estimate is
    unsuitable because it multiplies the sizes of joined tables.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def get_broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the inputs of ``rows`` fit ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_input_bytes(df) <= get_broadcast_threshold(df)


def materialize_if_large(summary_df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large input so downstream steps use its real size and keys."""
    return summary_df if is_broadcastable(summary_df) else materialize(summary_df)
