"""Tests for the array utilities and packet serialisation used by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm import arrays
from cartlake.llm.packets import pack_by_bucket, pack, unpack
from tests.llm.corpus import words_of

LONGS = st.integers(-(2**63), 2**63 - 1)


@given(
    st.lists(st.tuples(st.sampled_from([0, 3, 300, 2**40]), LONGS, st.integers(0, 999)))
)
def test_pack_by_bucket_groups_entries_and_preserves_order(entries):
    buckets, *columns = np.array(entries, np.int64).reshape(-1, 3).T
    packets = pack_by_bucket(buckets, *columns)
    assert packets["bucket"].to_pylist() == sorted(set(buckets))
    for bucket, packet in zip(*packets.columns):
        assert (
            unpack([packet]) == np.array(columns)[:, buckets == bucket.as_py()]
        ).all()


def test_unpack_concatenates_packets_of_different_widths_and_sizes():
    packets = pa.array(
        [pack(np.array(values, np.int64)) for values in ([0, 0], [], [-1, 70_000])]
    )
    assert unpack(packets).tolist() == [[0, 0, -1, 70_000]]


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2**62]), st.integers(0, 3), st.integers(0, 9))
    )
)
def test_sum_by_key_returns_totals_sorted_by_key(rows):
    *keys, values = np.array(rows, np.int64).reshape(-1, 3).T
    distinct_keys = sorted({row[:2] for row in rows})
    expected = [
        [*key, sum(row[2] for row in rows if row[:2] == key)] for key in distinct_keys
    ]
    assert np.transpose(arrays.sum_by_key(keys, values)).tolist() == expected


@given(
    st.lists(
        st.tuples(
            *[st.one_of(LONGS, st.sampled_from([-(2**63), -1, 0, 2**63 - 1]))] * 2
        )
    )
)
def test_sorts_and_deduplicates_pairs_across_full_int64_range(pairs):
    columns = np.array(pairs, np.int64).reshape(-1, 2).T
    assert list(zip(*arrays.sorted_pairs(*columns))) == sorted(pairs)
    assert list(zip(*arrays.distinct_pairs(*columns))) == sorted(set(pairs))


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row(sizes, limit):
    chunks = [
        sizes[row_slice]
        for row_slice in arrays.slices(np.array(sizes, np.int64), limit)
    ]
    assert [size for chunk in chunks for size in chunk] == sizes
    assert all(chunk and sum(chunk[:-1]) <= limit for chunk in chunks)


@given(st.lists(st.text("aé \t\n\v\f\r\x1c\x85\xa0\0"), min_size=1))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, indexes, lengths = arrays.split_words(pa.array(["skipped", *texts])[1:])
    assert arrays.to_list_array(words.take(indexes), lengths).to_pylist() == [
        *map(words_of, texts)
    ]
