"""Selects discriminative terms for the positive class (label 1) by sequential covering.

The most significant terms are selected first. The examples they cover are then removed, and the
other terms are rescored on the remaining examples. This surfaces the words of a rare language or
style with few examples, but not words that merely co-occur with an already selected term.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    greatest,
    lit,
    log,
    size,
    when,
)

from cartlake.operators.joins import join_dimension
from cartlake.session import create_summary_df
from cartlake.sources.scratch import delete_materialized, materialize

# Minimum ratio of a term's rate in positives to its rate in negatives, for candidate terms and for
# discriminative terms.
_CANDIDATE_RATIO = 3
_DISCRIMINATIVE_RATIO = 15

# G-test critical values for p = 1e-4 and p = 1e-5.
_MIN_G_STATISTIC = 15.1
_CONFIDENT_G_STATISTIC = 19.5


def select_discriminative_terms(
    occurrences: DataFrame, total_pos: int, total_neg: int
) -> dict[str, bool]:
    """Map each discriminative term to whether it would still qualify with one fewer example.

    The result is sorted by term. ``occurrences`` has one (``doc_id``, ``label``, ``term``) row per
    term per example. Each pass scores all candidates in Spark and collects only the statistically
    significant ones to the driver.
    """
    candidates = materialize(_candidates(occurrences, total_pos, total_neg))
    pos_occurrences = materialize(
        join_dimension(occurrences.where("label = 1"), candidates, "term", "inner")
    )
    selected_terms, covered_ids = {}, set()
    while True:
        covered = create_summary_df(
            pos_occurrences.sparkSession,
            [(doc_id,) for doc_id in covered_ids],
            "doc_id long",
        )
        uncovered = pos_occurrences.join(broadcast(covered), "doc_id", "anti")
        significant = _find_significant_terms(
            uncovered, total_pos - len(covered_ids), total_neg
        ).toArrow()
        if not len(significant):
            break
        threshold = min(pc.max(significant["strength"]).as_py(), _CONFIDENT_G_STATISTIC)
        new_terms = significant.filter(
            pc.greater_equal(significant["strength"], threshold)
        )
        selected_terms.update(
            zip(new_terms["term"].to_pylist(), new_terms["settled"].to_pylist())
        )
        covered_ids.update(
            pc.unique(pc.list_flatten(new_terms["examples"])).to_pylist()
        )
    delete_materialized(candidates)
    delete_materialized(pos_occurrences)
    return dict(sorted(selected_terms.items()))


def _candidates(occurrences: DataFrame, total_pos: int, total_neg: int) -> DataFrame:
    """Return each ``term`` overrepresented in positives, with its negative count as ``zeros``."""
    num_pos, num_neg = col("ones"), col("zeros")
    return (
        occurrences.groupBy("term")
        .agg(F.sum("label").alias("ones"), F.sum(1 - col("label")).alias("zeros"))
        .where(
            (num_pos > 1)
            & (num_pos * total_neg >= num_neg * total_pos * _CANDIDATE_RATIO)
        )
        .select("term", "zeros")
    )


def _find_significant_terms(
    pos_occurrences: DataFrame, total_pos: int, total_neg: int
) -> DataFrame:
    """Return the terms that pass the G-test, each with the positive ``examples`` containing it."""
    num_pos = size("examples").cast("long")
    num_neg = col("zeros")
    g_statistic = _g_statistic(num_pos, num_neg, total_pos, total_neg)
    is_stable = (
        _g_statistic(num_pos - 1, num_neg, total_pos, total_neg) >= _MIN_G_STATISTIC
    )
    return (
        pos_occurrences.groupBy("term", "zeros")
        .agg(collect_list("doc_id").alias("examples"))
        .select(
            "term",
            "examples",
            g_statistic.alias("strength"),
            is_stable.alias("settled"),
        )
        .where(col("strength") >= _MIN_G_STATISTIC)
    )


def _g_statistic(
    num_pos: Column, num_neg: Column, total_pos: int, total_neg: int
) -> Column:
    """Return the G statistic for a term strongly overrepresented in positives, otherwise 0."""
    alternative_ll = _log_likelihood(num_pos, num_neg) + _log_likelihood(
        total_pos - num_pos, total_neg - num_neg
    )
    null_ll = _log_likelihood(lit(total_pos), lit(total_neg))
    is_overrepresented = (num_pos > 0) & (
        num_pos * total_neg >= num_neg * total_pos * _DISCRIMINATIVE_RATIO
    )
    return when(is_overrepresented, 2 * (alternative_ll - null_ll)).otherwise(0.0)


def _log_likelihood(num_pos: Column, num_neg: Column) -> Column:
    """Return the log likelihood of the class counts under their observed proportions."""
    total = greatest(num_pos + num_neg, lit(1))
    return sum(
        count * log(greatest(count, lit(1)) / total) for count in (num_pos, num_neg)
    )
