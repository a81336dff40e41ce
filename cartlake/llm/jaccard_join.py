"""An exact Jaccard self-join on word shingles, using vertical partitioning.

The global shingle order is partitioned into fragments, which split every set into segments. Each
pair's overlap is counted per fragment and then summed, following Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics" (2017).

Only candidate pairs that pass lossless prefix, size, positional and parity sketch filters are
verified. To find connected components, each set is first compared with the centre of the posting
list of each of its prefix shingles, and then only with sets it is not yet connected to. As a
result, n near-duplicates need about n comparisons instead of n squared.
"""

import operator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from cartlake.llm.documents import text_or_empty, join_documents
from cartlake.llm.shingle_order import (
    FRAGMENT_SHIFT,
    SKETCH_WORDS,
    build_ordered_shingle_sets,
)
from cartlake.operators.components import find_component_members
from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import delete_materialized, materialize

# Each prefix shingle's posting list is salted into chunks of about this size.
_POSTINGS_PER_CHUNK = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace and A to Z are lowercased. A text shorter than the shingle
    size is a single shingle; a null or blank text has none and never matches. Texts are never
    truncated, the threshold is inclusive, and other columns are ignored. Empty input produces
    empty results.

    Each document is a ``node``, keyed by its id or by a hash of its text if the id is null. Rows
    that share an id form one document with the union of their shingles, and all get its result.
    """

    nodes: DataFrame
    sets: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, docs: DataFrame, words: int = 5, threshold: float = 0.8) -> Self:
        """Materialize the ordered shingle sets. Equal sets are represented by their smallest node."""
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )
        threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
        texts = docs.select(
            col("doc_id").cast("long"), _node_id(), text_or_empty().alias("text")
        )
        sets = materialize(
            build_ordered_shingle_sets(texts.drop("doc_id"), words, threshold_ratio)
        )
        matchable_sets = sets.where(col("digest").isNotNull())
        representatives = matchable_sets.groupBy("digest").agg(
            F.min("node").alias("representative")
        )
        isolated_sets = sets.where(col("digest").isNull()).withColumn(
            "representative", col("node")
        )
        assigned_sets = materialize(
            join_dimension(matchable_sets, representatives, "digest")
            .unionByName(isolated_sets)
            .drop("digest")
        )
        delete_materialized(sets)
        return cls(materialize(texts.drop("text")), assigned_sets, threshold_ratio)

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``node``, ``n_shingles`` and ``representative`` per document."""
        joined = join_dimension(
            self.nodes, self.sets.select("node", "size", "representative"), "node"
        )
        return joined.selectExpr(
            "doc_id",
            "node",
            "coalesce(size, 0) AS n_shingles",
            "coalesce(representative, node) AS representative",
        )

    def links(self) -> DataFrame:
        """Return all edges between representatives: ``low``, ``high``, ``overlap``, ``jaccard``."""
        postings = _with_centres(self._prefixes())
        return self._linked(self._candidates(postings, postings))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` per document.

        ``component_id`` is the smallest id in the connected component, or null if all are null.
        """
        assignments = materialize(self._placed())
        component_ids = assignments.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return join_dimension(assignments, component_ids, "component").select(
            "doc_id", "n_shingles", "component_id"
        )

    def first_nodes(self) -> DataFrame:
        """Return the ``node`` with the smallest id in each component, ordering null ids last."""
        first_node = min_by("node", struct(col("doc_id").isNull(), "node")).alias(
            "node"
        )
        return self._placed().groupBy("component").agg(first_node).select("node")

    def _placed(self) -> DataFrame:
        """Assign each row of ``members`` to its connected ``component``."""
        postings = _with_centres(self._prefixes())
        centre_candidates = postings.where(self._may_link(col("holder"), col("centre")))
        initial_components = find_component_members(
            self._linked(_distinct_edges(centre_candidates, "holder", "centre")),
            "low",
            "high",
        )

        assigned_postings = postings.select(
            "*",
            col("holder.node").alias("part"),
            col("centre.node").alias("centre_part"),
        )
        assigned_postings = materialize(
            _map_to_components(
                assigned_postings, initial_components, "part", "centre_part"
            )
        )
        assigned_postings = assigned_postings.withColumn(
            "holder", col("holder").withField("part", col("part"))
        )
        unmatched_postings = assigned_postings.where(col("part") != col("centre_part"))
        cross_edges = materialize(
            self._linked(self._candidates(unmatched_postings, assigned_postings))
        )
        merged_components = find_component_members(
            _map_to_components(cross_edges, initial_components, "low", "high"),
            "low",
            "high",
        )

        members = self.members().withColumnRenamed("representative", "component")
        return _map_to_components(
            materialize(_map_to_components(members, initial_components, "component")),
            merged_components,
            "component",
        )

    def _representatives(self) -> DataFrame:
        return self.sets.where(col("node") == col("representative"))

    def _prefixes(self) -> DataFrame:
        """Build the prefix index: one posting per ``shingle`` that could be a match's rarest.

        ``holder`` describes the set containing the shingle: ``lone`` counts the shingles unique to
        that set, and ``rest`` counts its shingles from this one onwards.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
        return (
            self._representatives()
            .selectExpr("node", "size", "sketch", "flatten(segments) AS shingles")
            .selectExpr(
                "node",
                "size",
                "sketch",
                "size(shingles) AS shared",
                f"slice(shingles, 1, greatest(size(shingles) - {min_overlap} + 1, 0)) AS prefix",
            )
            .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
            .selectExpr(
                "shingle",
                "struct(node, node AS part, size, size - shared AS lone, shared - place AS rest,"
                " sketch) AS holder",
            )
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and sum of sizes meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator

    def _may_link(self, left: Column, right: Column) -> Column:
        """Reject pairs already connected or unable to match with this as rarest shared shingle."""
        total_size = left["size"] + right["size"]
        sketch_distances = [
            bit_count(left["sketch"][word].bitwiseXOR(right["sketch"][word]))
            for word in range(SKETCH_WORDS)
        ]
        min_difference = reduce(
            operator.add, sketch_distances, left["lone"] + right["lone"]
        )
        return (
            (left["part"] != right["part"])
            & self._enough(least(left["rest"], right["rest"]), total_size)
            & self._enough(total_size - min_difference, 2 * total_size)
        )

    def _candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Join probes to postings on shingle and return the distinct pairs that pass the filters."""
        can_meet_threshold = self._enough(
            col("holder.rest"), col("holder.size") + col("least_size")
        )
        replicated_probes = probes.where(can_meet_threshold).selectExpr(
            "shingle", "holder AS seeker", "explode(sequence(0, pieces - 1)) AS piece"
        )
        salted_postings = postings.selectExpr(
            "shingle", "holder", "pmod(xxhash64(holder.node), pieces) AS piece"
        )
        joined = replicated_probes.join(salted_postings, ["shingle", "piece"])
        candidates = joined.where(self._may_link(col("seeker"), col("holder")))
        return _distinct_edges(candidates, "seeker", "holder")

    def _linked(self, pairs: DataFrame) -> DataFrame:
        """Verify candidate pairs by summing their per-fragment overlaps and applying the threshold."""
        pairs = materialize(pairs)
        sets = self._representatives()
        fragment = shiftright(col("segment")[0], FRAGMENT_SHIFT).alias("fragment")
        low_sets = sets.selectExpr("node AS low", "size AS low_size", "segments")
        low_segments = (
            join_dimension(pairs, low_sets, "low", "inner")
            .select("low", "high", "low_size", explode("segments").alias("segment"))
            .withColumn("cell", struct(col("high").alias("node"), fragment))
        )
        high_segments = sets.select(
            "node", "size", explode("segments").alias("segment")
        ).select(
            struct("node", fragment).alias("cell"),
            "size",
            col("segment").alias("other"),
        )
        partial_overlaps = join_dimension(
            low_segments, high_segments, "cell", "inner"
        ).selectExpr(
            "low",
            "high",
            "low_size + size AS sizes",
            "size(array_intersect(segment, other)) AS n",
        )
        return (
            partial_overlaps.groupBy("low", "high", "sizes")
            .agg(F.sum("n").alias("overlap"))
            .where(self._enough(col("overlap"), col("sizes")))
            .selectExpr(
                "low", "high", "overlap", "overlap / (sizes - overlap) AS jaccard"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each ``JaccardJoin`` component, with all its columns.

    Documents without words never match, so all are retained. Rows sharing an id are deduplicated.
    """
    retained_keys = materialize(
        JaccardJoin.of(docs, words, threshold).first_nodes().toDF("key")
    )
    return join_documents(retained_keys, docs, _node_id()).select("document.*")


def _node_id() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty())).alias("node")


def _with_centres(prefixes: DataFrame) -> DataFrame:
    """Keep shared prefix shingles and add their ``centre``: the set with fewest rarer shingles."""
    shingle_stats = prefixes.groupBy("shingle").agg(
        expr("min_by(holder, (holder.size - holder.rest, holder.node)) AS centre"),
        F.min("holder.size").alias("least_size"),
        count("*").alias("holders"),
    )
    shared_shingles = shingle_stats.where(col("holders") > 1).withColumn(
        "pieces", ceil(col("holders") / _POSTINGS_PER_CHUNK)
    )
    return materialize(
        join_dimension(prefixes, shared_shingles.drop("holders"), "shingle", "inner")
    )


def _distinct_edges(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    node_cols = f"{left_col}.node", f"{right_col}.node"
    return df.select(
        least(*node_cols).alias("low"), greatest(*node_cols).alias("high")
    ).distinct()


def _map_to_components(
    df: DataFrame, components: DataFrame, *columns: str
) -> DataFrame:
    """Replace the node ids in ``columns`` with component ids, leaving unmatched nodes unchanged."""
    mapped = df
    for column in columns:
        joined = join_dimension(
            mapped, components.toDF(column, "found"), column, keys_from=df
        )
        mapped = joined.withColumn(column, coalesce("found", column)).drop("found")
    return mapped
