"""Multi-stage shuffle that keeps packets large regardless of the number of buckets.

If every block sent a packet to every bucket, the packet count would grow quadratically with corpus
size, until each packet held a single entry. Instead, a block partitions its entries by just one
digit of the target bucket's hash. A relay merges the entries for one digit value from a group of
blocks (a lane) and repartitions them by the next digit. Each stage is a ``groupBy`` whose groups
are roughly the size of a block.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cartlake.llm import arrays
from cartlake.llm.packets import pack_by_bucket, map_buckets

# Approximate maximum number of packets per block. Above the default, per-packet overhead costs
# more time than an extra relay stage.
FAN_OUT_KEY = "spark.cartlake.llm.fanOut"
_DEFAULT_FAN_OUT = 8192


@dataclass(frozen=True)
class ShuffleRoute:
    """A route from blocks to buckets with ``relays`` intermediate stages of fan-out ``radix``.

    A bucket receives the same entries regardless of the route. Entries from the same block stay
    contiguous and in order.
    """

    relays: int
    radix: int

    @classmethod
    def among(cls, spark: SparkSession, num_groups: int) -> Self:
        """Return the shortest route for roughly ``num_groups`` blocks and as many buckets."""
        fan_out = int(spark.conf.get(FAN_OUT_KEY, str(_DEFAULT_FAN_OUT)))
        if fan_out < 2:
            raise ValueError(f"{FAN_OUT_KEY} must be at least 2")
        num_stages = next(n for n in count(1) if fan_out**n >= num_groups)
        return cls(
            num_stages - 1,
            next(radix for radix in count(1) if radix**num_stages >= num_groups),
        )

    def send(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack one block's entries into first-stage packets routed to their target ``buckets``."""
        lane = _compute_lane_hash(buckets, *columns) if self.relays else 0
        return self._forward(0, lane, [buckets, *columns])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle the packets from ``send`` through the relays until each targets one bucket."""
        for stage in range(1, self.relays + 1):
            packets = map_buckets(packets, partial(self._forward, stage))
        return packets

    def _forward(
        self, stage: int, relay_id: int, entries: np.ndarray
    ) -> pa.RecordBatch:
        """Repartition entries for the next stage.

        A relay id starts as a lane id, and each stage replaces one more of its digits with the
        corresponding digit of the bucket's hash.
        """
        buckets, *columns = entries
        if stage == self.relays:
            return pack_by_bucket(buckets, *columns)
        modulus = self.radix ** (stage + 1)
        lane = relay_id % self.radix ** (self.relays + 1) // modulus
        return pack_by_bucket(
            lane * modulus + arrays.mix64(buckets) % modulus, buckets, *columns
        )


def _compute_lane_hash(*columns: np.ndarray) -> int:
    """Hash the partition id and entries, ignoring row order, so retries take the same route."""
    task_context = TaskContext.get()
    hashes = np.append(
        arrays.hash_rows(columns), task_context.partitionId() if task_context else 0
    )
    return int(arrays.mix64(hashes).sum())
