"""Removes boilerplate lines by template mining, using only DataFrame functions.

Lines are parsed like logs in He et al., "Drain" (2017): a fixed-depth tree routes a line to a leaf
by its token count and leading tokens, and tokens containing digits are masked up front. Drain then
merges lines sequentially. This version instead counts each token at each position within a leaf,
and treats tokens much rarer than the majority of their line as variables, so the result is
order-independent. Leaves, lines and templates are identified by 64-bit hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartlake.llm.documents import WORD_PATTERN, repartition_if_small, text_or_empty
from cartlake.operators.joins import join_dimension, salted_join
from cartlake.sources.scratch import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Drops the lines whose template occurs in at least ``min_documents`` documents.

    A line is routed by its first ``depth`` tokens. It is generalised only if it shares at least a
    ``similarity`` fraction of its tokens with other lines in its leaf; otherwise it matches only
    exact duplicates. A line too short for that threshold to allow ``free_words`` variable tokens
    may still have them, unless its prefix mostly starts other lines, as common prose prefixes do.

    A line duplicated across different texts, but too few for a template, is kept only in the first.
    """

    min_documents: int = 3
    depth: int = 2
    similarity: float = 0.7
    free_words: int = 2

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the cleaned ``text``, ``n_lines`` and the 0-based ``dropped_lines``.

        Texts are split on line feeds, and blank lines are always kept. A null text stays null and
        has no lines. A document may lose all its lines, so deduplicate documents first. Rows with
        the same id and text count as one document and get the same result; the id may be null.
        Texts are never truncated, other columns are ignored, and empty input gives an empty result.
        The first text is the one with the smallest id, with nulls last and ties broken by a hash.
        """
        keyed_docs = repartition_if_small(docs).select(
            "doc_id",
            col("text").cast("string"),
            xxhash64("doc_id", text_or_empty()).alias("document"),
        )
        numbered_lines = posexplode(split("text", "\n")).alias("number", "content")
        lines = (
            keyed_docs.withColumn("whole", xxhash64("text"))
            .select("doc_id", "whole", "document", numbered_lines)
            .where(col("content").rlike(WORD_PATTERN))
            .withColumns({"line": xxhash64("content"), "tokens": _tokenize("content")})
        )
        route_cols = self._route(col("tokens"))
        routed = materialize(
            lines.select("doc_id", "whole", "document", "number", "line", *route_cols)
        )
        routed = routed.withColumn("leaf", xxhash64("size", "opening"))
        candidates = self._varied_lines(lines, routed)
        templates = materialize(
            self._templates(candidates, self._bulks(candidates, routed))
        )
        occurrences = materialize(
            join_dimension(routed, templates, "line").selectExpr(
                "document", "number", "coalesce(template, line) AS template"
            )
        )
        frequent_templates = (
            occurrences.groupBy("template")
            .agg(count_distinct("document").alias("documents"))
            .where(col("documents") >= self.min_documents)
        )
        dropped_lines = (
            join_dimension(occurrences, frequent_templates, "template", "semi")
            .select("document", "number")
            .unionByName(_find_duplicate_lines(routed))
            .groupBy("document")
            .agg(sort_array(collect_set("number")).alias("dropped"))
        )
        return _drop_lines(
            _join_to_texts(keyed_docs, dropped_lines, "document", "left", keyed_docs)
        )

    def _route(self, tokens: Column) -> list[Column]:
        prefix = transform(F.slice(tokens, 1, self.depth), _mask_digits)
        return [size(tokens).alias("size"), xxhash64(prefix).alias("opening")]

    def _varied_lines(self, lines: DataFrame, routed: DataFrame) -> DataFrame:
        """Return the distinct lines of leaves with enough variants and occurrences to template."""
        line_counts = routed.groupBy("line", "leaf").agg(count("*").alias("repeats"))
        candidate_leaves = (
            line_counts.groupBy("leaf")
            .agg(count("*").alias("lines"), F.sum("repeats").alias("repeats"))
            .where((col("lines") > 1) & (col("repeats") >= self.min_documents))
        )
        candidates = join_dimension(
            line_counts, candidate_leaves, "leaf", "semi", keys_from=routed
        )
        contents = lines.select("number", "line", "content")
        matched = _join_to_texts(contents, candidates, "line", "inner", routed)
        return materialize(matched.drop("number").distinct())

    def _bulks(self, lines: DataFrame, routed: DataFrame) -> DataFrame:
        """Compute ``bulk``, the minimum number of tokens each ``line`` must share with others."""
        min_shared = ceil(col("size") * lit(self.similarity).cast("decimal(7, 6)"))
        min_fixed = greatest(col("size") - self.free_words, lit(max(self.depth, 1)))
        short_line_prefixes = materialize(
            routed.groupBy("opening")
            .agg(
                count_if(min_fixed < min_shared).alias("short"),
                count("*").alias("lines"),
            )
            .where(
                (col("short") >= self.min_documents)
                & (2 * col("short") >= col("lines"))
            )
        )
        line_stats = join_dimension(
            lines.select("line", *self._route(_tokenize("content"))),
            short_line_prefixes,
            "opening",
        )
        threshold = when(col("short").isNull(), min_shared).otherwise(
            least(min_shared, min_fixed)
        )
        return line_stats.select("line", threshold.cast("int").alias("bulk"))

    def _templates(self, lines: DataFrame, thresholds: DataFrame) -> DataFrame:
        """Compute the ``template`` hash of each ``line`` that can be generalised."""
        slots = lines.select(
            "line",
            "leaf",
            "repeats",
            posexplode(_tokenize("content")).alias("place", "token"),
        ).withColumn("token", _mask_digits(col("token")))
        slots = slots.select(
            "line",
            "repeats",
            xxhash64("leaf", "place", "token").alias("slot"),
            (col("token") != WILDCARD).alias("literal"),
        )
        frequent_slots = materialize(
            slots.groupBy("slot", "literal")
            .agg(F.sum("repeats").alias("support"))
            .where(col("support") >= self.min_documents)
        )
        slots_per_line = (
            join_dimension(
                slots.select("line", "slot"), frequent_slots, "slot", "inner"
            )
            .groupBy("line")
            .agg(sort_array(collect_list(struct("support", "slot", "literal")), False))
            .toDF("line", "slots")
        )
        with_thresholds = slots_per_line.join(thresholds, "line")
        is_constant = (
            "slot -> slot.literal AND 2 * slot.support > get(slots, bulk - 1).support"
        )
        return (
            with_thresholds.selectExpr(
                "line", f"filter(slots, {is_constant}) AS constants"
            )
            .where("size(constants) > 0")
            .selectExpr("line", "xxhash64(sort_array(constants.slot)) AS template")
        )


def _find_duplicate_lines(routed: DataFrame) -> DataFrame:
    """Return ``document`` and ``number`` of lines found verbatim in an earlier, different text."""
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "whole")
    first_occurrences = materialize(
        routed.groupBy("line")
        .agg(
            F.min(sort_key).alias("first"),
            (F.min("whole") < F.max("whole")).alias("shared"),
        )
        .where("shared")
        .select("line", col("first.whole").alias("first"))
    )
    occurrences = routed.select("document", "number", "line", "whole")
    shared_lines = _join_to_texts(
        occurrences, first_occurrences, "line", "inner", routed
    )
    return shared_lines.where(col("whole") != col("first")).select("document", "number")


def _join_to_texts(
    texts: DataFrame, lookup: DataFrame, key: str, how: str, keys_from: DataFrame
) -> DataFrame:
    """Join ``lookup`` to ``texts`` with a salted shuffle hash join, to avoid sorting the texts.

    ``lookup`` grows with the corpus, so it is never broadcast.
    """
    return salted_join(texts, lookup.hint("shuffle_hash"), key, how, keys_from)


def _tokenize(col_name: str) -> Column:
    return regexp_extract_all(col_name, lit(WORD_PATTERN), 0)


def _mask_digits(token: Column) -> Column:
    return when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _drop_lines(docs: DataFrame) -> DataFrame:
    kept_indices = "array_except(sequence(0, size(lines) - 1), dropped)"
    return docs.selectExpr(
        "doc_id", "text", "split(text, '\\n') AS lines", "dropped"
    ).selectExpr(
        "doc_id",
        f"nvl2(dropped, array_join(transform({kept_indices}, n -> lines[n]), '\\n'), text) AS text",
        "coalesce(array_size(lines), 0) AS n_lines",
        "coalesce(dropped, array()) AS dropped_lines",
    )
