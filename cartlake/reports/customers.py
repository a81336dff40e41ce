"""Reports on unique customers. ``orders`` holds the sales orders with a non-null ``PERSON`` key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    floor,
    grouping_id,
    lit,
    struct,
    timestamp_add,
    to_date,
    unix_date,
    when,
)

from cartlake.functions.classes import delay_bucket
from cartlake.functions.measures import MONEY, money_total, rate, safe_divide
from cartlake.functions.times import month_index
from cartlake.model.columns import MONTH, PERSON, PURCHASED, RECEIVED
from cartlake.model.enrich import with_item_totals
from cartlake.model.facts import deliveries
from cartlake.operators.joins import join_dimension
from cartlake.operators.sketches import distinct_estimate, distinct_sketch
from cartlake.operators.windows import RangePartitionedGroups
from cartlake.sources.scratch import materialize_with_metric

MAX_RFM_SCORE = 5
FOLLOW_UP_DAYS = 180


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute retention by monthly first-purchase cohort and months since the first purchase.

    Orders are pre-aggregated by customer and month, so each customer has at most one row per month.
    """
    active_months = (
        orders.dropna(subset=MONTH)
        .groupBy(PERSON, MONTH)
        .agg(F.count("*").alias("orders"))
        .withColumn("cohort_month", F.min(MONTH).over(Window.partitionBy(PERSON)))
    )
    months_since = month_index(MONTH) - month_index("cohort_month")
    # Every customer is active in their first month, so the maximum count is the cohort size.
    cohort_size = F.max("active_persons").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_persons"), F.sum("orders").alias("total_orders")
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_persons", "cohort_size"))
    )


def repurchase_by_delay(
    orders: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Compute the repurchase rate by the delay bucket of each customer's first order.

    Each customer is observed for ``follow_up_days`` after that delivery. Customers whose follow-up
    period ends after the latest purchase in the data are excluded. A first order without a promised
    date gets a null bucket.
    """
    dated_orders = orders.dropna(subset=PURCHASED)
    order_struct = struct(
        PURCHASED,
        "order_id",
        "order_status",
        RECEIVED,
        "delivery_time_days",
        "delay_days",
    )
    first_orders = (
        dated_orders.groupBy(PERSON)
        .agg(F.min(order_struct).alias("first"))
        .select(PERSON, "first.*")
    )
    follow_up_periods = deliveries(first_orders).select(
        PERSON,
        when(col("delay_days").isNotNull(), delay_bucket("delay_days")).alias(
            "delay_bucket"
        ),
        col(RECEIVED).alias("since"),
        timestamp_add("DAY", lit(follow_up_days), RECEIVED).alias("until"),
    )
    completed_periods = follow_up_periods.where(
        col("until") <= dated_orders.agg(F.max(PURCHASED)).scalar()
    )
    is_repurchase = (col(PURCHASED) > col("since")) & (col(PURCHASED) <= col("until"))
    return (
        join_dimension(
            dated_orders.select(PURCHASED, PERSON), completed_periods, PERSON, "inner"
        )
        .groupBy(PERSON, "delay_bucket")
        .agg(bool_or(is_repurchase).alias("came_back"))
        .groupBy("delay_bucket")
        .agg(
            F.count("*").alias("persons"),
            count_if("came_back").alias("returning_persons"),
            rate("came_back").alias("repurchase_rate"),
        )
    )


def rfm_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) values and quintile scores.

    A score is 1 plus the number of exact quintile boundaries that the value exceeds, so ties get
    the same score. Only distinct values are sorted to find the 12 boundaries.
    """
    rfm_values = (
        with_item_totals(orders.dropna(subset=PURCHASED), items)
        .groupBy(PERSON)
        .agg(
            unix_date(to_date(F.max(PURCHASED))).alias("last_day"),
            F.count("*").alias("frequency"),
            money_total("gmv").alias("monetary"),
        )
    )
    customers, (customer_count, latest_day) = materialize_with_metric(
        rfm_values, struct(F.count("*"), F.max("last_day"))
    )
    measure_by_score = {
        "r_score": "last_day",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    scores = dict.fromkeys(measure_by_score.values(), lit(1))
    for measure, boundary, steps in _compute_quintile_boundaries(
        customers, list(scores), customer_count
    ).collect():
        scores[measure] += when(col(measure) > boundary, steps).otherwise(0)
    return customers.select(
        PERSON,
        (lit(latest_day).cast("int") - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *[scores[measure].alias(name) for name, measure in measure_by_score.items()],
    )


def _compute_quintile_boundaries(
    customers: DataFrame, measures: list[str], customer_count: int
) -> DataFrame:
    """Return up to five boundaries per measure, each with the score increment for exceeding it."""
    value_counts = (
        customers.select(*[col(measure).cast(MONEY) for measure in measures])
        .unpivot([], measures, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("persons"))
    )
    ranked = RangePartitionedGroups.of(value_counts, ["value"], group_by=["measure"])
    cumulative_counts = ranked.with_running_sums(so_far=col("persons")).rows

    def to_quintile(count: Column) -> Column:
        return floor(safe_divide(MAX_RFM_SCORE * count, lit(customer_count)))

    steps = to_quintile(col("so_far")) - to_quintile(col("so_far") - col("persons"))
    return cumulative_counts.select(
        "measure", "value", steps.cast("int").alias("steps")
    ).where("steps > 0")


def buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build an order count and a mergeable distinct-buyer sketch per month and customer state."""
    return orders.groupBy(MONTH, "customer_state").agg(
        F.count("*").alias("total_orders"), distinct_sketch(PERSON).alias("persons")
    )


def estimate_unique_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and state, per month, per state and overall.

    Distinct counts are not additive, but their sketches can be merged without rescanning orders.
    """
    level = lit(["month_state", "month", "state", "all"])[grouping_id().cast("int")]
    return (
        sketches.cube(MONTH, "customer_state")
        .agg(
            level.alias("level"),
            F.sum("total_orders").alias("total_orders"),
            distinct_estimate("persons").alias("unique_persons"),
        )
        .select("level", MONTH, "customer_state", "total_orders", "unique_persons")
    )
