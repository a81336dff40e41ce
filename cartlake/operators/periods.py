"""Build SCD Type 2 validity periods from successive record versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, every, explode, struct, when

from cartlake.operators.windows import sort_within_groups


def build_validity_periods(
    versions: DataFrame,
    key: str,
    state_col: str,
    order_by: Sequence[str],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Collapse consecutive versions of a ``key`` with the same state into one row per period.

    Null counts as a state. ``order_by`` is the version timestamp followed by tie-breakers. A period
    is valid from its first version until the next period starts, so a key has no gaps or overlaps.
    """
    # Wrap the state in a struct so a null state equals itself but differs from a missing version.
    state_struct = struct(state_col)
    is_period_start = ~state_struct.eqNullSafe(col("previous"))
    numbered = (
        sort_within_groups(versions, key, order_by, keys_from)
        .with_previous("previous", state_struct)
        .with_running_sums(own_period=is_period_start.cast("int"))
        .rows
    )

    # Assign each version to its period. A period's first version also closes the previous period.
    period_no = col("own_period").cast("int")
    timestamp = col(order_by[0])
    boundary_periods = when(
        is_period_start & (period_no > 1), array(period_no, period_no - 1)
    )
    exploded = numbered.withColumn(
        "period_no", explode(boundary_periods.otherwise(array(period_no)))
    )
    in_period = col("period_no") == period_no
    period_state = when(in_period, col(state_col)).otherwise(col("previous")[state_col])
    return exploded.groupBy(key, "period_no", period_state.alias(state_col)).agg(
        F.min(timestamp).alias("valid_from"),
        F.max(when(~in_period, timestamp)).alias("valid_to"),
        every(in_period).alias("is_current"),
        count_if(in_period).alias("version_count"),
    )
