"""Shuffles integer columns as compressed packets instead of one row per value.

One Spark row per word takes several times the size of the corpus text. A packet stores all of one
block's entries for one bucket as byte planes, which takes only a few bytes per word.
"""

import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm.arrays import find_runs

PACKET_SCHEMA = "bucket long, packet binary"

# Target number of entries per bucket. A task needs about 150 bytes of memory per entry.
BUCKET_ENTRIES_KEY = "spark.cartlake.llm.bucketEntries"
_DEFAULT_BUCKET_ENTRIES = 1_000_000


def bucket_count(spark: SparkSession, n_entries: int) -> int:
    """Return the number of buckets needed to bound task memory and use all cores."""
    capacity = int(spark.conf.get(BUCKET_ENTRIES_KEY, str(_DEFAULT_BUCKET_ENTRIES)))
    return max(math.ceil(n_entries / capacity), spark.sparkContext.defaultParallelism)


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length columns into one compressed packet."""
    return _compress(zstandard.ZstdCompressor(1), *_split_byte_planes(columns))


def pack_by_bucket(buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Return one ``PACKET_SCHEMA`` row per non-empty bucket, preserving entry order within it."""
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    order = np.argsort(downcast_buckets, kind="stable")
    starts, lengths = find_runs(downcast_buckets.take(order))
    widths, planes = _split_byte_planes(column.take(order) for column in columns)
    compressor = zstandard.ZstdCompressor(1)
    packets = [
        _compress(compressor, widths, [plane[start:stop] for plane in planes])
        for start, stop in zip(starts, starts + lengths)
    ]
    bucket_ids = pa.array(buckets[order[starts]], pa.int64())
    return pa.record_batch(
        {"bucket": bucket_ids, "packet": pa.array(packets, pa.binary())}
    )


def unpack(packets: Iterable[pa.Scalar]) -> np.ndarray:
    """Deserialize one or more packets into an int64 array of shape (columns, entries)."""
    decompressor = zstandard.ZstdDecompressor()
    parts = []
    for packet in packets:
        payload = decompressor.decompress(packet.as_buffer())
        widths = payload[1 : 1 + payload[0]]
        planes = np.frombuffer(payload, np.uint8)[1 + len(widths) :]
        parts.append((widths, planes.reshape(sum(widths), len(planes) // sum(widths))))

    values = np.zeros(
        (len(parts[0][0]), sum(planes.shape[1] for _, planes in parts), 8), np.uint8
    )
    start = 0
    for widths, planes in parts:
        stop = start + planes.shape[1]
        for column, width in zip(values, widths):
            column[start:stop, :width], planes = planes[:width].T, planes[width:]
        start = stop
    return values.view("<i8")[:, :, 0]


def map_buckets(
    packets: DataFrame,
    func: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by bucket and call ``func(bucket, columns)`` once per bucket."""

    def apply(key, table):
        return pa.Table.from_batches([func(key[0].as_py(), unpack(table["packet"]))])

    return packets.groupBy("bucket").applyInArrow(apply, schema)


def map_rows(
    df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str = PACKET_SCHEMA
) -> DataFrame:
    """Call ``func`` with the Arrow values of each row. Intended for rows that hold whole blocks."""

    def apply(batches):
        for batch in batches:
            for values in zip(*batch.columns):
                yield func(*values)

    return df.mapInArrow(apply, schema)


def _split_byte_planes(
    columns: Iterable[np.ndarray],
) -> tuple[list[int], list[np.ndarray]]:
    """Return each column's byte width and its byte planes, least significant first."""
    widths, planes = [], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8").view("<u8")
        widths.append(math.ceil(int(values.max(initial=1)).bit_length() / 8))
        planes += [
            values.view(np.uint8)[offset::8].copy() for offset in range(widths[-1])
        ]
    return widths, planes


def _compress(
    compressor: zstandard.ZstdCompressor,
    widths: Sequence[int],
    planes: Sequence[np.ndarray],
) -> bytes:
    """Compress each byte plane as a separate zstd block, so it gets its own entropy coding."""
    header = bytes([len(widths), *widths])
    stream = compressor.compressobj(size=len(header) + sum(map(len, planes)))
    parts = [stream.compress(header)]
    for plane in planes:
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])
