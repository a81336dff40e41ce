"""Formats pairs of chosen and rejected conversations for preference training.

The common prefix of turns is rendered and tokenised once, as the prompt. The remaining turns on
each side form its completion, with a loss mask that is 1 on assistant tokens.

Turns are shuffled once, by conversation, before tokenisation. If any conversation is too large for
a single task, they are range-partitioned instead, which requires additional shuffles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cartlake.llm import arrays
from cartlake.llm.documents import text_or_empty
from cartlake.llm.tokenizer import Tokenizer
from cartlake.operators.joins import salted_join
from cartlake.operators.skew import has_oversized_key
from cartlake.operators.windows import SortedGroups, RangePartitionedGroups
from cartlake.shipping import ship_library

_SIDES = ("chosen", "rejected")
_SECTIONS = ("prompt", *_SIDES)
_OUTPUT_SCHEMA = (
    "part long, shared_turns long, usable boolean, prompt string, chosen string, rejected string,"
    " prompt_ids array<int>, chosen_ids array<int>, rejected_ids array<int>,"
    " chosen_mask array<tinyint>, rejected_mask array<tinyint>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``before_role``, role, ``after_role``, text and ``end_of_turn``.

    Only ``end_of_turn`` may contain special tokens, so a text cannot inject an end-of-turn token.
    """

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    assistant: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1_000,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by their ``conv_id``.

    Returns ``conv_id``, ``part``, ``shared_turns``, ``usable``, the texts ``prompt``, ``chosen``
    and ``rejected``, their ``_ids``, and the completions' ``_mask``. A pair is usable if both
    completions contain an assistant turn. Identical or unpaired conversations are marked unusable.

    A pair is one row, ``part`` 0, unless it has more than ``turns_per_row`` turns. In that case
    each column continues in the next part, so no conversation has to fit in a single task.

    Turns are compared by role and full text, ordered by ``turn``; gaps are ignored, nulls sort
    last, and ties are broken by a content hash. Duplicate rows count once. A null text is treated
    as empty, a null role as "unknown", and rows with a null id as one conversation. Other columns
    are ignored, and empty inputs give an empty result.
    """
    ship_library(chosen.sparkSession)
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    align = (
        _align_in_ranges if has_oversized_key(turns, "conv_id") else _align_in_groups
    )
    aligned = align(turns, _turn_boundary_aggregates(template))

    in_prompt = col("place") < col("shared_turns")
    parts = (
        aligned.withColumn("shared_turns", coalesce("first_difference", "places"))
        .groupBy(
            "conv_id",
            expr(f"place div {turns_per_row}").alias("part"),
            "shared_turns",
            expr("least(last_chosen, last_rejected) >= shared_turns").alias("usable"),
        )
        .agg(
            _collect_sorted_turns("chosen", in_prompt).alias("prompt"),
            *[_collect_sorted_turns(side, ~in_prompt).alias(side) for side in _SIDES],
        )
    )
    schema = (
        f"conv_id {parts.schema['conv_id'].dataType.simpleString()}, {_OUTPUT_SCHEMA}"
    )
    return parts.mapInArrow(partial(_format_parts, tokenizer, template), schema)


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit("unknown")).alias("role")
    content = struct(role, text_or_empty().alias("text"))
    sort_key = struct(
        col("turn").isNull().alias("last"), "turn", xxhash64(content).alias("hash")
    )
    return df.select(
        "conv_id",
        sort_key.alias("rank"),
        content.alias("content"),
        lit(side).alias("side"),
    )


def _turn_boundary_aggregates(template: ChatTemplate) -> dict[str, Column]:
    """Build per-pair aggregates: turn count, first mismatch and each side's last assistant turn."""
    differs = ~col("chosen").eqNullSafe(col("rejected"))
    aggs = {
        "places": count("*"),
        "first_difference": F.min(when(differs, col("place"))),
    }
    for side in _SIDES:
        is_assistant = col(f"{side}.role") == template.assistant
        aggs[f"last_{side}"] = F.max(when(is_assistant, col("place")).otherwise(-1))
    return aggs


def _align_in_groups(turns: DataFrame, landmarks: dict[str, Column]) -> DataFrame:
    """Align turns and add the per-pair ``landmarks`` aggregates, reusing one partitioning."""
    merged = _merge_shared_turns(turns.repartition("conv_id"))
    pair_window = Window.partitionBy("conv_id")
    return _align_turns(SortedGroups(merged, ["conv_id"], ["rank"])).withColumns(
        {name: agg.over(pair_window) for name, agg in landmarks.items()}
    )


def _align_in_ranges(turns: DataFrame, landmarks: dict[str, Column]) -> DataFrame:
    """Align turns like ``_align_in_groups``, for conversations that span multiple tasks.

    The id is wrapped in a struct to make the join key null-safe.
    """
    ranges = RangePartitionedGroups.of(
        _merge_shared_turns(turns), ["rank"], ["conv_id"]
    )
    aligned = _align_turns(ranges).withColumn("pair", struct("conv_id"))
    pair_stats = aligned.groupBy("pair").agg(
        *[agg.alias(name) for name, agg in landmarks.items()]
    )
    keys = ranges.rows.select(struct("conv_id").alias("pair"))
    return salted_join(aligned, pair_stats, "pair", keys_from=keys)


def _merge_shared_turns(turns: DataFrame) -> DataFrame:
    """Deduplicate turns across both sides, flagging which sides contain each turn."""
    return turns.groupBy("conv_id", "rank", "content").agg(
        *[F.max(col("side") == side).cast("int").alias(f"in_{side}") for side in _SIDES]
    )


def _align_turns(merged: SortedGroups) -> DataFrame:
    """Return each side's turn per ``conv_id`` and 0-based ``place``, or null past its last turn."""
    running_counts = merged.with_running_sums(
        **{f"{side}_so_far": col(f"in_{side}") for side in _SIDES}
    )
    stack_args = ", ".join(
        f"'{side}', if(in_{side} = 1, {side}_so_far - 1, NULL)" for side in _SIDES
    )
    return (
        running_counts.rows.selectExpr(
            "conv_id", "content", f"stack(2, {stack_args}) AS (side, place)"
        )
        .where(col("place").isNotNull())
        .groupBy("place", "conv_id")
        .agg(
            *[
                expr(f"max(content) FILTER (WHERE side = '{side}') AS {side}")
                for side in _SIDES
            ]
        )
    )


def _collect_sorted_turns(side: str, condition: Column) -> Column:
    """Collect one side's turns that match ``condition``, sorted by position."""
    turn = struct("place", f"{side}.role", f"{side}.text")
    return sort_array(collect_list(when(condition & col(side).isNotNull(), turn)))


def _format_parts(
    tokenizer: Tokenizer, template: ChatTemplate, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = sum(_text_sizes(batch[section]) for section in _SECTIONS)
        for block in (
            batch[row_slice] for row_slice in arrays.slices(sizes, arrays.BLOCK_BYTES)
        ):
            # Render the sections together so that each distinct word is tokenised only once.
            sections = pa.concat_arrays([block[section] for section in _SECTIONS])
            texts, ids, masks = (
                [
                    column.slice(start, len(block))
                    for start in range(0, len(column), len(block))
                ]
                for column in _render(sections, tokenizer, template)
            )
            yield pa.record_batch(
                {
                    name: block[name]
                    for name in ("conv_id", "part", "shared_turns", "usable")
                }
                | dict(zip(_SECTIONS, texts))
                | {
                    f"{section}_ids": section_ids
                    for section, section_ids in zip(_SECTIONS, ids)
                }
                | {f"{side}_mask": mask for side, mask in zip(_SIDES, masks[1:])}
            )


def _text_sizes(sections: pa.ListArray) -> np.ndarray:
    sizes = pc.binary_length(sections.flatten().field("text")).to_numpy()
    return arrays.row_sums(sizes, sections.value_lengths().to_numpy())


def _render(
    sections: pa.ListArray, tokenizer: Tokenizer, template: ChatTemplate
) -> tuple[pa.Array, pa.ListArray, pa.ListArray]:
    """Render lists of turns to text, token ids and loss masks.

    Each turn has three segments: header, text and end-of-turn marker.
    """
    roles, texts = (sections.flatten().field(name) for name in ("role", "text"))
    headers = pc.binary_join_element_wise(
        template.before_role, roles, template.after_role, ""
    )
    plain = pa.concat_arrays([headers, texts])
    end_marker = pa.array([template.end_of_turn])
    turn_indices = np.arange(len(roles))
    order = np.column_stack(
        [
            turn_indices,
            len(roles) + turn_indices,
            np.full_like(turn_indices, len(plain)),
        ]
    ).ravel()

    segments = pa.concat_arrays([plain, end_marker]).take(order)
    encoded = [
        tokenizer.encode(plain[chunk], specials=False)
        for chunk in arrays.text_slices(plain)
    ]
    ids = pa.concat_arrays([*encoded, tokenizer.encode(end_marker)]).take(order)
    is_assistant = pc.equal(roles, template.assistant).to_numpy(zero_copy_only=False)
    loss_mask = np.outer(is_assistant, [0, 1, 1]).astype(np.int8).ravel()

    segment_counts = 3 * sections.value_lengths().to_numpy()
    lengths = ids.value_lengths().to_numpy()
    token_counts = arrays.row_sums(lengths, segment_counts)
    return (
        pc.binary_join(arrays.to_list_array(segments, segment_counts), ""),
        arrays.to_list_array(ids.flatten(), token_counts),
        arrays.to_list_array(np.repeat(loss_mask, lengths), token_counts),
    )
