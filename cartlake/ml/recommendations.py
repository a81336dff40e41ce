"""Recommend products based on co-occurrence in consecutive purchases.

Each product has a ranking (``chart``) of the products bought directly before or after it, ordered
by frequency. This yields one pair per purchase, however much a person buys. Recommendations come
from the ranking for the person's latest product, backfilled from the bestseller ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    sequence,
    struct,
)

from cartlake.model.columns import PERSON, PURCHASED
from cartlake.model.enrich import join_order_items
from cartlake.operators.frames import union_by_name, get_top_n_per_group
from cartlake.operators.joins import join_dimension
from cartlake.operators.sizes import materialize_if_large
from cartlake.operators.skew import repartition_unless_skewed
from cartlake.operators.windows import RangePartitionedGroups, sort_within_groups
from cartlake.sources.scratch import materialize

NUM_RECOMMENDATIONS = 5

_PURCHASE_ORDER = ("first_bought", "first_place", "product_id")
# Rankings are joined in pages of this many products. Most people need only the first page.
_PAGE_SIZE = 16


def recommend(
    orders: DataFrame, items: DataFrame, top_k: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return, for each person in ``orders``, the ``top_k`` products that only others have bought.

    A person gets fewer recommendations only if they already own nearly every product.
    """
    purchases = materialize(
        join_order_items(orders, items.where("product_id IS NOT NULL"))
        .groupBy(PERSON, "product_id")
        .agg(
            F.min(PURCHASED).alias("first_bought"),
            F.min("order_item_id").alias("first_place"),
        )
    )
    owned = purchases.select(PERSON, "product_id", lit(True).alias("is_owned"))
    unowned_candidates = (
        repartition_unless_skewed(
            union_by_name([owned, _generate_candidates(purchases, top_k)]),
            PERSON,
            keys_from=purchases,
        )
        .groupBy(PERSON, "product_id")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("is_owned", "companion_rank", "sales_rank")
            ]
        )
        .where("is_owned IS NULL")
    )
    sort_order = (asc_nulls_last("companion_rank"), asc("sales_rank"))
    recommendations = get_top_n_per_group(
        unowned_candidates, [PERSON], top_k, *sort_order
    )
    return recommendations.select(PERSON, "position", "product_id")


def _generate_candidates(purchases: DataFrame, top_k: int) -> DataFrame:
    """Return the first n + ``top_k`` entries of both rankings for a person with n products.

    At most n of those are already owned, so no lower-ranked entry could be recommended.
    """
    persons = purchases.groupBy(PERSON).agg(
        max_by("product_id", struct(*_PURCHASE_ORDER)).alias("latest_id"),
        (count("*") + top_k).alias("depth"),
    )
    page_starts = sequence(lit(1), "depth", lit(_PAGE_SIZE))
    page_requests = (
        materialize_if_large(persons)
        .withColumn("chart", explode(array("latest_id", lit(None))))
        .withColumn("rank", explode(page_starts))
        .select(PERSON, "depth", _page_key())
    )
    return (
        join_dimension(page_requests, _build_ranking_pages(purchases), "page", "inner")
        .select(PERSON, "depth", "page.chart", inline("places"))
        .where("rank <= depth")
        .selectExpr(
            PERSON,
            "product_id",
            "if(chart IS NULL, NULL, rank) AS companion_rank",
            "if(chart IS NULL, rank, NULL) AS sales_rank",
        )
    )


def _build_ranking_pages(purchases: DataFrame) -> DataFrame:
    """Collect the entries (``places``) of each ranking ``page``. Bestsellers have a null ``chart``."""
    sorted_purchases = sort_within_groups(purchases, PERSON, _PURCHASE_ORDER)
    sale = "struct(string(NULL) AS chart, product_id)"
    forward = "struct(previous_id AS chart, product_id)"
    backward = "struct(product_id AS chart, previous_id AS product_id)"
    pairs_expr = (
        f"if(previous_id IS NULL, array({sale}), array({sale}, {forward}, {backward}))"
    )
    pair_counts = (
        sorted_purchases.with_previous("previous_id", col("product_id"))
        .rows.select(inline(expr(pairs_expr)))
        .groupBy("chart", "product_id")
        .agg((-count("*")).alias("most_votes_first"))
    )
    return (
        RangePartitionedGroups.of(
            pair_counts, ["most_votes_first", "product_id"], group_by=["chart"]
        )
        .with_running_sums(rank=lit(1))
        .rows.groupBy(_page_key())
        .agg(collect_list(struct("product_id", "rank")).alias("places"))
    )


def _page_key() -> Column:
    """Return the join key of the page containing a given ``chart`` and ``rank``."""
    return expr(f"struct(chart, (rank - 1) DIV {_PAGE_SIZE} AS number)").alias("page")
