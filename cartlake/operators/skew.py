"""Detect skewed keys before shuffling on them.

Detection requires a scan of the key column. Operators that need it accept ``keys_from``, the stored
table the keys originate from, to avoid computing an expensive input twice. Hot keys are cached, so
a column checked by several operators is scanned once.
"""

from dataclasses import dataclass, field
from functools import lru_cache
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from cartlake.operators.sizes import estimate_input_bytes, is_broadcastable
from cartlake.operators.sketches import frequent_values

# A key is hot if it would fill a shuffle partition on its own, with the threshold clamped to these
# bounds. The lower bound caps the number of hot keys at 1,250; AQE handles milder skew in joins.
_LEAST_HOT_SHARE = 0.001
_MAX_HOT_KEY_THRESHOLD = 0.1

# Below the lower bound, keys are counted in a sample of this many rows per shuffle partition.
_SAMPLES_PER_PARTITION = 100


@dataclass
class _HotKeyCacheEntry:
    """Cached hot keys for one column, populated by the first caller."""

    lock: Lock = field(default_factory=Lock)
    shares: dict[int, float] | None = None


@lru_cache(maxsize=256)
def _get_cache_entry(*_column_identity: object) -> _HotKeyCacheEntry:
    return _HotKeyCacheEntry()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    df: DataFrame, key: str, keys_from: DataFrame | None = None
) -> dict[int, float]:
    """Return the estimated fraction of rows for each hot ``key``, in descending order.

    Keys are identified by their ``xxhash64``, which supports nulls and keys of any type.
    """
    if is_broadcastable(df):
        return {}
    threshold = min(
        max(1 / get_shuffle_partitions(df), _LEAST_HOT_SHARE), _MAX_HOT_KEY_THRESHOLD
    )
    keys = (df if keys_from is None else keys_from).select(xxhash64(key).alias("key"))
    cache_entry = _get_cache_entry(
        keys.semanticHash(), estimate_input_bytes(keys), threshold
    )
    with cache_entry.lock:
        if cache_entry.shares is None:
            hot_keys = frequent_values(keys, col("key"), threshold).collect()
            hot_keys.sort(key=lambda row: -row.estimated_rows)
            cache_entry.shares = {
                value: count / total for value, count, total in hot_keys
            }
    return cache_entry.shares


def has_oversized_key(
    df: DataFrame, key: str, keys_from: DataFrame | None = None
) -> bool:
    """Return whether any key would overload a shuffle partition, even if it is not a hot key."""
    if find_hot_keys(df, key, keys_from):
        return True
    num_partitions = get_shuffle_partitions(df)
    if is_broadcastable(df) or 1 / num_partitions >= _LEAST_HOT_SHARE:
        return False
    keys = (df if keys_from is None else keys_from).select(col(key).alias("key"))
    fraction = min(_SAMPLES_PER_PARTITION * num_partitions / max(keys.count(), 1), 1.0)
    sample_counts = keys.sample(fraction, seed=0).groupBy("key").count()
    return sample_counts.where(col("count") > _SAMPLES_PER_PARTITION).count() > 0


def repartition_unless_skewed(
    df: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key`` so a finer-grained aggregation and a later join share one shuffle.

    Skewed input is returned unchanged, so partial aggregation reduces hot keys before any shuffle.
    """
    return df if has_oversized_key(df, key, keys_from) else df.repartition(key)
