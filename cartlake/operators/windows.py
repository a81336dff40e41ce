"""Window functions that scale to groups of any size, or to a whole table.

A standard window processes each group in a single task. When a group is too large, the rows are
range-partitioned evenly, the window runs within each range, and one row per range carries state
over to the next. In all cases the ordering must have no ties.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cartlake.operators.sizes import is_broadcastable
from cartlake.operators.skew import has_oversized_key, get_shuffle_partitions
from cartlake.sources.scratch import materialize_with_metric

_RANGE = "_range"
_CARRY = "_carry"


@dataclass(frozen=True)
class SortedGroups:
    """Window operations over ordered groups that each fit in a single task."""

    frame: DataFrame
    group_by: Sequence[str]
    order_by: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.frame

    def with_previous(self, name: str, value: Column) -> Self:
        """Add ``value`` lagged by one row within the group, or null for the group's first row."""
        return replace(
            self, frame=self.frame.withColumn(name, lag(value).over(self._window))
        )

    def with_running_sums(self, **values: Column) -> Self:
        """Add a running sum per group for each non-null value, including the current row."""
        sums = {name: self._sum_so_far(value) for name, value in values.items()}
        return replace(self, frame=self.frame.withColumns(sums))

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.group_by).orderBy(*self.order_by)

    def _sum_so_far(self, value: Column) -> Column:
        cumulative_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(cumulative_window)


@dataclass(frozen=True)
class RangePartitionedGroups(SortedGroups):
    """Window operations over range-partitioned rows, allowing a group to span many tasks."""

    range_count: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[str], group_by: Sequence[str] = ()
    ) -> Self:
        """Range-partition and materialize ``df``, as Spark would pick new bounds on every use."""
        # Without a count, ranges are coalesced by compressed size, which understates a hot group.
        partition_args = [] if is_broadcastable(df) else [get_shuffle_partitions(df)]
        partitioned = df.repartitionByRange(*partition_args, *group_by, *order_by)
        materialized, max_range_id = materialize_with_metric(
            partitioned.withColumn(_RANGE, spark_partition_id()),
            zeroifnull(F.max(_RANGE)),
        )
        return cls(materialized, group_by, order_by, max_range_id + 1)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self.frame.drop(_RANGE)

    def with_previous(self, name: str, value: Column) -> Self:
        """Add ``value`` lagged by one row within the group, including across range boundaries."""
        last_row = max_by(
            struct(self._group.alias("group"), value.alias("value")),
            struct(*self.group_by, *self.order_by),
        )
        with_carry = self._with_carry(
            self.frame.groupBy(_RANGE).agg(last_row.alias(_CARRY))
        )
        is_first_row = row_number().over(self._window) == 1
        previous = when(is_first_row, self._carried("value")).otherwise(
            lag(value).over(self._window)
        )
        return replace(self, frame=with_carry.withColumn(name, previous).drop(_CARRY))

    def with_running_sums(self, **values: Column) -> Self:
        """Add running sums, each offset by its group's total over the preceding ranges."""
        partial_sums = self.frame.groupBy(_RANGE, *self.group_by).agg(
            *[F.sum(value).alias(name) for name, value in values.items()]
        )
        last_groups = partial_sums.groupBy(_RANGE).agg(
            F.max(struct(self._group.alias("group"), *values)).alias("last")
        )
        cumulative_window = Window.partitionBy("last.group").orderBy(_RANGE)
        totals = [
            F.sum(f"last.{name}").over(cumulative_window).alias(name) for name in values
        ]
        with_carry = self._with_carry(
            last_groups.select(_RANGE, struct("last.group", *totals).alias(_CARRY))
        )
        running_sums = {
            name: self._sum_so_far(value) + zeroifnull(self._carried(name))
            for name, value in values.items()
        }
        return replace(self, frame=with_carry.withColumns(running_sums).drop(_CARRY))

    @property
    def _group(self) -> Column:
        return struct(*self.group_by) if self.group_by else lit(0)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.group_by).orderBy(*self.order_by)

    def _with_carry(self, end_states: DataFrame) -> DataFrame:
        """Join each range to the previous range's end state (one row per shuffle partition).

        Partitioning by ID gives each range its own task; hashing would assign several to some tasks.
        """
        previous_state = lag(_CARRY).over(Window.orderBy(_RANGE)).alias(_CARRY)
        ranges = self.frame.repartitionById(self.range_count, _RANGE)
        return ranges.join(
            broadcast(end_states.select(_RANGE, previous_state)), _RANGE, "left"
        )

    def _carried(self, field: str) -> Column:
        return when(col(f"{_CARRY}.group") == self._group, col(f"{_CARRY}.{field}"))


def sort_within_groups(
    df: DataFrame, key: str, order_by: Sequence[str], keys_from: DataFrame | None = None
) -> SortedGroups:
    """Return ordered groups by ``key``, using range partitioning only if the key is skewed."""
    if has_oversized_key(df, key, keys_from):
        return RangePartitionedGroups.of(df, order_by, [key])
    return SortedGroups(df, [key], order_by)
