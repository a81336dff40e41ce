"""Many-to-one joins that handle skew from hot or null join keys on the fact side."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.operators.sizes import get_broadcast_threshold, is_broadcastable
from cartlake.operators.skew import find_hot_keys, get_shuffle_partitions

_SALT = "_salt"

# Size salt buckets so that this many fill a partition, which distributes hot keys evenly.
_SALT_BUCKETS_PER_PARTITION = 128

# Size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
_BYTES_PER_WORD = 32


def join_dimension(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that is unique on ``key``. ``how`` is left, inner, semi or anti.

    Broadcasts the dimension if it fits the threshold, and falls back to ``salted_join`` otherwise.
    """
    if is_broadcastable(dim_df):
        return fact_df.join(broadcast(dim_df), key, how)
    return salted_join(fact_df, dim_df, key, how, keys_from)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension like ``join_dimension``, but shuffle both sides.

    Fact rows for a hot key are salted into small buckets, and its dimension row is copied to each.
    """
    hot_keys = find_hot_keys(fact_df, key, keys_from)
    if not hot_keys:
        return fact_df.join(dim_df, key, how)

    # Derive the salt from the input partition ID and the first non-key column, usually the row ID.
    # Unlike a random salt, it is stable across task retries.
    num_buckets = _salt_bucket_count(key, hot_keys, get_shuffle_partitions(fact_df))
    fact_salt = pmod(
        F.hash(spark_partition_id(), *fact_df.drop(key).columns[:1]), num_buckets
    )
    dim_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        fact_df.withColumn(_SALT, fact_salt)
        .join(dim_df.withColumn(_SALT, dim_salts), [key, _SALT], how)
        .drop(_SALT)
    )


def _salt_bucket_count(
    key: str, hot_keys: dict[int, float], num_partitions: int
) -> Column:
    """Return a key's salt bucket count: proportional to its share of rows if hot, otherwise 1."""
    total_buckets = num_partitions * _SALT_BUCKETS_PER_PARTITION
    entries = [
        f"{hashed}L, {math.ceil(share * total_buckets)}"
        for hashed, share in hot_keys.items()
    ]
    key_hash = xxhash64(key)
    bucket_counts = expr(f"map({', '.join(entries)})")
    return when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``.

    If ``keys_df`` is small, ``df`` is not shuffled. Otherwise only the rows that pass a Bloom
    filter of its keys are shuffled.
    """
    candidates = (
        _apply_bloom_filter(df, keys_df, key, "semi")
        if _should_use_bloom_filter(keys_df)
        else df
    )
    return join_dimension(
        candidates, keys_df.select(key).distinct(), key, "semi", keys_from=df
    )


def anti_join(df: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` is not in ``exclude_df``. Bloom filter misses skip the shuffle."""
    keys_df = exclude_df.select(key)
    if not _should_use_bloom_filter(exclude_df):
        return join_dimension(df, keys_df, key, "anti")
    false_positives = join_dimension(
        _apply_bloom_filter(df, keys_df, key, "semi"),
        keys_df,
        key,
        "anti",
        keys_from=df,
    )
    return _apply_bloom_filter(df, keys_df, key, "anti").unionByName(
        false_positives.hint("rebalance")
    )


def prefilter_by_keys(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table at scan time to the join keys of a batch.

    If the batch is too large to broadcast, a Bloom filter of its keys is used instead. This keeps
    all matching rows plus some false positives, which the downstream join drops.
    """
    if is_broadcastable(df):
        return df
    if is_broadcastable(batch_df):
        return semi_join(df, batch_df, key)
    return (
        _apply_bloom_filter(df, batch_df, key, "semi")
        if _should_use_bloom_filter(batch_df)
        else df
    )


def _should_use_bloom_filter(keys_df: DataFrame) -> bool:
    return get_broadcast_threshold(keys_df) >= _BYTES_PER_WORD and not is_broadcastable(
        keys_df
    )


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Return the rows whose ``key`` may be in ``keys_df`` (semi) or is definitely absent (anti).

    The key must have the same type on both sides. Each key sets three bits in one word. The filter
    always fits the broadcast threshold, so more keys raise the false positive rate, not memory use.
    """
    hash_sql = f"xxhash64(`{key}`)"
    num_words = get_broadcast_threshold(keys_df) // _BYTES_PER_WORD
    word_index = expr(f"pmod({hash_sql} >> 18, {num_words})")
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, how)
