"""BPE encoding and decoding of DataFrames in a single pass, without a shuffle.

All three operators process rows independently, so duplicates are preserved and empty input gives
empty output. Nulls are treated as empty, and texts are never truncated. The result columns replace
the input column; other columns pass through unless a result column has the same name.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cartlake.llm import arrays
from cartlake.llm.documents import prepare_for_python_udf, text_or_empty
from cartlake.llm.tokenizer import Tokenizer

# Encoding uses about 30x the block size in memory, and ``encode`` often runs when executors are
# already under memory pressure. Its blocks are kept small, at the cost of about 25% more runtime.
_TEXT_BYTES_PER_BLOCK = 2 << 20
_IDS_PER_BLOCK = 1_000_000


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode the ``text`` column into ``token_ids``."""

    def encode_block(texts):
        return [tokenizer.encode(texts)]

    return _map_text_blocks(
        docs_df, encode_block, "token_ids array<int>", _TEXT_BYTES_PER_BLOCK
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the ``token_ids`` column into ``text``."""

    def decode_block(token_ids):
        return [tokenizer.decode(token_ids)]

    def slice_blocks(token_ids):
        return arrays.slices(
            token_ids.value_lengths().fill_null(0).to_numpy(), _IDS_PER_BLOCK
        )

    return _map_column_blocks(
        df, "token_ids", slice_blocks, decode_block, "text string"
    )


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode ``text`` into ``packed_ids`` and decode them into ``decoded``, to audit a tokenizer.

    Token IDs are packed as little-endian 32-bit integers to match the training file format.
    """

    def round_trip_block(texts):
        token_ids = tokenizer.encode(texts)
        id_bytes = token_ids.values.to_numpy().astype("<u4").view("u1")
        packed = arrays.bytes_to_texts(
            id_bytes, 4 * token_ids.offsets.to_numpy().astype("i8")
        )
        return [packed.cast(pa.binary()), tokenizer.decode(token_ids)]

    return _map_text_blocks(
        docs_df,
        round_trip_block,
        "packed_ids binary, decoded string",
        arrays.BLOCK_BYTES,
    )


def _map_text_blocks(
    docs_df: DataFrame,
    transform: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
    block_bytes: int,
) -> DataFrame:
    texts_df = prepare_for_python_udf(docs_df).withColumn("text", text_or_empty())
    slice_blocks = partial(arrays.text_slices, limit=block_bytes)
    return _map_column_blocks(texts_df, "text", slice_blocks, transform, result_ddl)


def _map_column_blocks(
    df: DataFrame,
    input_col: str,
    slice_blocks: Callable[[pa.Array], Iterable[slice]],
    transform: Callable[[pa.Array], Sequence[pa.Array]],
    result_ddl: str,
) -> DataFrame:
    """Apply ``transform`` to a column one block at a time to limit task memory usage."""
    result_schema = StructType.fromDDL(result_ddl)
    df = df.drop(*result_schema.names)

    def process_batches(batches):
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in slice_blocks(batch[input_col])
        ):
            passthrough = block.drop_columns(input_col)
            columns = [*passthrough.columns, *transform(block[input_col])]
            yield pa.record_batch(
                columns, names=[*passthrough.column_names, *result_schema.names]
            )
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(
        process_batches, StructType([*df.drop(input_col).schema, *result_schema])
    )
