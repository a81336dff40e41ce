"""Upsert changed records into a partitioned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, struct

from cartlake.operators.frames import deduplicate_by_key
from cartlake.operators.joins import semi_join, anti_join
from cartlake.sources.partitioned import PartitionedTable, Partitions
from cartlake.sources.scratch import (
    delete_materialized,
    materialize,
    materialize_with_metric,
)

# The join key, wrapped in a struct for null-safe equality.
_KEY = "_key"


def upsert(
    table: PartitionedTable,
    changes: DataFrame,
    key: str,
    precedence: Sequence[str],
    before_write: Callable[[Partitions], None] | None = None,
) -> None:
    """Upsert ``changes``, keeping the existing or new row with the highest ``precedence`` per key.

    Null is a valid key. Changes are evaluated once and compared only with existing rows that share
    their keys. Only partitions that an applied change moves a row into or out of are rewritten,
    after being passed to ``before_write``; few, if any, of their other rows are shuffled. Stale and
    duplicate changes write nothing, so the upsert is idempotent.
    """

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumn(_KEY, struct(key))

    def find_matches(target: DataFrame) -> DataFrame:
        return semi_join(with_join_key(target), with_join_key(latest), _KEY)

    table.recover()
    latest = materialize(deduplicate_by_key(changes, key, precedence))
    partition_col = table.partition_by
    matched_partitions = [
        value
        for (value,) in find_matches(table.read())
        .select(partition_col)
        .distinct()
        .collect()
    ]

    sort_key = struct(
        *precedence, *[name for name in latest.columns if name not in precedence]
    )
    existing = find_matches(table.read(matched_partitions)).select(
        _KEY, sort_key.alias("held")
    )
    joined = with_join_key(latest).join(existing, _KEY, "left")
    partition_metric = collect_set(
        expr(
            f"array({partition_col}, nvl2(held, held.{partition_col}, {partition_col}))"
        )
    )
    upserts, partition_pairs = materialize_with_metric(
        joined.where(col("held").isNull() | (sort_key > col("held"))), partition_metric
    )
    if partitions := {value for pair in partition_pairs for value in pair}:
        if before_write:
            before_write(partitions)
        unchanged = anti_join(with_join_key(table.read(partitions)), upserts, _KEY)
        incoming = table.in_even_files(upserts.select(latest.columns))
        table.replace(
            partitions, unchanged.drop(_KEY).unionByName(incoming), rebalance=False
        )
    delete_materialized(latest)
    delete_materialized(upserts)
