"""Link buyer identities that probably belong to the same person or household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cartlake.model.columns import PERSON
from cartlake.model.enrich import person_orders
from cartlake.operators.components import connected_components
from cartlake.operators.joins import join_dimension
from cartlake.operators.sizes import materialize_if_large
from cartlake.sources.scratch import materialize


def find_linked_groups(
    reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Assign each person to a connected component of people linked by shared review ids.

    The group id is the smallest person id in the group. Each author of a review is linked to the
    author with the smallest id, which yields the same components as linking all pairs.
    """
    authors = materialize(_find_shared_review_authors(reviews, orders, customers))
    first_authors = authors.groupBy("review_id").agg(
        F.min(PERSON).alias("first_author")
    )
    edges = join_dimension(authors, first_authors, "review_id", "inner")
    components = connected_components(edges, PERSON, "first_author").withColumnRenamed(
        "node", PERSON
    )
    persons = customers.select(PERSON).dropna().distinct()
    return persons.join(components, PERSON, "left").select(
        PERSON,
        coalesce("component", PERSON).alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _find_shared_review_authors(
    reviews: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up authors only for the few review ids that occur more than once."""
    review_keys = reviews.where("review_id IS NOT NULL").select("review_id", "order_id")
    duplicate_ids = review_keys.groupBy("review_id").count().where("count > 1")
    shared_reviews = materialize_if_large(
        join_dimension(
            review_keys, materialize_if_large(duplicate_ids), "review_id", "semi"
        )
    )
    review_orders = join_dimension(
        shared_reviews, orders.select("order_id", "customer_id"), "order_id", "inner"
    )
    return person_orders(materialize_if_large(review_orders), customers).select(
        "review_id", PERSON
    )
