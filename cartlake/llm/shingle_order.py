"""Converts documents to globally ordered sets of word shingles, split into fragments.

Shingles are ordered rarest first. Fragment boundaries fall where document frequency doubles, so
fragment f holds the shingles that occur in about 2^f documents. A shingle unique to one document
cannot contribute to an overlap, so it is only counted. Shingles are identified by 63-bit hashes.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from cartlake.llm import arrays
from cartlake.llm.documents import prepare_for_python_udf
from cartlake.llm.packets import PACKET_SCHEMA, bucket_count, map_buckets
from cartlake.llm.routing import ShuffleRoute

# Bit offset of the fragment number, which occupies the high bits of a shingle's rank.
FRAGMENT_SHIFT = 56

# Number of 64-bit words in a set's parity sketch.
SKETCH_WORDS = 8

# A shingle found in at least this many documents of one block goes to the last fragment without a
# global count. Its entries are partitioned by document to avoid skewing a single bucket.
_COMMON_SHINGLE_THRESHOLD = 32
_LAST_FRAGMENT = 63

_BYTES_PER_WORD = 6
_SETS_SCHEMA = "node long, size long, digest binary, sketch array<long>, segments array<array<long>>"


def build_ordered_shingle_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return the shingle set ``size`` for each ``node`` whose ``text`` contains words.

    The remaining columns are null or empty unless at least a ``threshold`` fraction of the set's
    shingles also occur in other sets. ``segments`` holds the sorted ranks of the shared shingles,
    grouped by fragment. ``digest`` is equal for equal sets, and ``sketch`` holds the parity of the
    shared shingles hashed to each bit.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = bucket_count(texts.sparkSession, total_bytes // _BYTES_PER_WORD)
    route = ShuffleRoute.among(texts.sparkSession, buckets)

    def emit_postings(batches):
        for block in arrays.iter_text_blocks(batches):
            yield _partition_by_shingle(
                route, buckets, *_hash_shingles(block, shingle_size)
            )

    # Sort so that a retried task sees the same blocks.
    sorted_texts = prepare_for_python_udf(texts).sortWithinPartitions("node", "text")
    postings = route.deliver(sorted_texts.mapInArrow(emit_postings, PACKET_SCHEMA))
    ranked = route.deliver(
        map_buckets(postings, partial(_rank_shingles, route, buckets))
    )
    return map_buckets(ranked, partial(_assemble_sets, threshold), _SETS_SCHEMA)


def _hash_shingles(
    block: pa.RecordBatch, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node and hash of every shingle. Texts that are too short are padded to one."""
    vocabulary, word_indices, lengths = arrays.split_words(
        pc.ascii_lower(block["text"])
    )
    padded_lengths = np.maximum(lengths, shingle_size)
    starts = arrays.lengths_to_offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum(), np.int64)
    word_hashes[arrays.expand_ranges(starts, lengths)] = arrays.hash_words(vocabulary)[
        word_indices
    ]

    hashes = word_hashes
    for offset in range(1, shingle_size):
        hashes = arrays.mix64(hashes[:-1]) + word_hashes[offset:]
    counts = np.where(lengths > 0, padded_lengths - shingle_size + 1, 0)
    return (
        np.repeat(block["node"].to_numpy(), counts),
        hashes[arrays.expand_ranges(starts, counts)],
    )


def _partition_by_shingle(
    route: ShuffleRoute, buckets: int, nodes: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    """Partition postings by shingle hash, or by node for common shingles.

    The lowest hash bit flags a common shingle. One of its postings is still partitioned by hash, so
    that the shingle's own bucket sees the flag.
    """
    hashes, nodes = arrays.distinct_pairs(hashes & ~1, nodes)
    _, counts = arrays.find_runs(hashes)
    is_common = np.repeat(counts >= _COMMON_SHINGLE_THRESHOLD, counts)
    partition_by_node = is_common & ~arrays.is_run_start(hashes)
    target_buckets = arrays.mix64(np.where(partition_by_node, nodes, hashes)) % buckets
    return route.send(target_buckets, hashes | is_common, nodes)


def _rank_shingles(
    route: ShuffleRoute, buckets: int, bucket: int, postings: np.ndarray
) -> pa.RecordBatch:
    """Emit, per node, the ranks of its shared shingles and the negated count of unshared ones."""
    flagged_hashes, nodes = arrays.distinct_pairs(*postings)
    starts, counts = arrays.find_runs(flagged_hashes >> 1)
    is_common = flagged_hashes[starts + counts - 1] & 1 == 1
    is_shared = is_common | (counts > 1)
    fragments = np.where(
        is_common, _LAST_FRAGMENT, np.ceil(np.log2(counts)).astype(np.int64)
    )
    truncated_hashes = (flagged_hashes[starts] >> 1) % (1 << FRAGMENT_SHIFT)
    positions = np.where(
        is_common, truncated_hashes, np.cumsum(is_shared) * buckets + bucket
    )
    ranks = np.repeat(
        (fragments << FRAGMENT_SHIFT | positions)[is_shared], counts[is_shared]
    )

    unshared_nodes, unshared_counts = np.unique(
        nodes[starts[~is_shared]], return_counts=True
    )
    nodes = np.concatenate([nodes[np.repeat(is_shared, counts)], unshared_nodes])
    return route.send(
        arrays.mix64(nodes) % buckets, nodes, np.concatenate([ranks, -unshared_counts])
    )


def _assemble_sets(threshold: Fraction, _: int, entries: np.ndarray) -> pa.RecordBatch:
    nodes, ranks = arrays.sorted_pairs(*entries)
    keep_mask = (ranks < 0) | arrays.is_run_start(nodes, ranks)
    nodes, ranks = nodes[keep_mask], ranks[keep_mask]
    starts, lengths = arrays.find_runs(nodes)
    num_shared = arrays.row_sums(ranks >= 0, lengths)
    sizes = num_shared - arrays.row_sums(np.minimum(ranks, 0), lengths)
    can_match = num_shared * threshold.denominator >= sizes * threshold.numerator

    ranks = ranks[(ranks >= 0) & np.repeat(can_match, lengths)]
    rows = arrays.lengths_to_row_indices(num_shared * can_match)
    offsets = arrays.lengths_to_offsets(num_shared * can_match)
    digests = [None] * len(starts)
    for row in np.flatnonzero(can_match):
        node_suffix = (
            b""
            if num_shared[row] == sizes[row]
            else b"+" + nodes[starts[row]].tobytes()
        )
        rank_bytes = ranks[offsets[row] : offsets[row + 1]].tobytes()
        digests[row] = xxhash.xxh3_128_digest(rank_bytes + node_suffix)

    sketches = np.zeros((len(starts), SKETCH_WORDS), np.int64)
    word, bit = np.divmod(arrays.mix64(ranks) % (64 * SKETCH_WORDS), 64)
    np.bitwise_xor.at(sketches, (rows, word), 1 << bit)
    segment_starts, segment_lengths = arrays.find_runs(rows, ranks >> FRAGMENT_SHIFT)
    segments = arrays.to_list_array(ranks, segment_lengths)
    segment_counts = np.bincount(rows[segment_starts], minlength=len(starts))
    return pa.record_batch(
        {
            "node": nodes[starts],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "sketch": arrays.to_list_array(
                sketches.ravel(), np.full(len(starts), SKETCH_WORDS)
            ),
            "segments": arrays.to_list_array(segments, segment_counts),
        }
    )
