"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a chain of n nodes takes about log n iterations. The minimum neighbour
is aggregated map-side before any shuffle, so nodes can have arbitrarily high degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import delete_materialized, materialize_with_metric


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` (minimum node ID) and ``size``."""
    members = find_component_members(input_edges, src_col, dst_col)
    sizes = members.groupBy("component").agg((count("*") + 1).alias("size"))
    roots = sizes.selectExpr("component AS node", "component", "size")
    return roots.unionByName(join_dimension(members, sizes, "component"))


def find_component_members(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Materialize a mapping from each non-root ``node`` to its ``component`` (minimum node ID)."""
    edges = input_edges.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges, changes = materialize_with_metric(edges.distinct(), count("*"))
    while changes:
        contracted, changes = materialize_with_metric(
            _contract_edges(edges), count_if("moved")
        )
        delete_materialized(edges)
        edges = contracted
    return edges.selectExpr("high AS node", "low AS component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step. If no edge changes, all components are stars."""
    large_star = join_dimension(
        edges, _get_min_neighbours(edges, "low"), "low"
    ).selectExpr(
        "high", "coalesce(smallest, low) AS low", "smallest IS NOT NULL AS moved"
    )
    joined = join_dimension(
        large_star, _get_min_neighbours(large_star, "high"), "high", keys_from=edges
    )
    return (
        joined.selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low <> smallest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )
