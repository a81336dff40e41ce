"""Satisfaction reports. ``reviews`` is the satisfaction mart, or any DataFrame with the required columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    grouping,
    lit,
    stddev_pop,
    when,
)

from cartlake.functions.classes import NPS_CLASSES, SENTIMENTS
from cartlake.functions.measures import rate, safe_divide, share
from cartlake.model.columns import MONTH


def net_promoter_score() -> Column:
    """Return the NPS aggregate: promoters minus detractors, as a percentage of all reviews."""
    return avg("nps_score_contribution").alias("nps")


def nps_by_month(reviews: DataFrame) -> DataFrame:
    """Compute NPS and its class counts per purchase month, plus a total row labeled "all"."""
    monthly_nps = reviews.rollup(MONTH).agg(
        when(grouping(MONTH) == 1, "all").otherwise(col(MONTH)).alias("label"),
        count("*").alias("reviews"),
        *[
            count_if(col("nps_category") == name).alias(f"{name}s")
            for name in NPS_CLASSES
        ],
        net_promoter_score(),
        avg("review_score").alias("avg_score"),
    )
    return _ensure_total_row(
        monthly_nps.drop(MONTH).withColumnRenamed("label", MONTH), MONTH, "all"
    )


def by_category(reviews: DataFrame) -> DataFrame:
    """Compute the average score, sentiment counts and NPS per main category."""
    return reviews.groupBy("main_category").agg(
        count("*").alias("reviews"),
        avg("review_score").alias("avg_score"),
        *[count_if(col("review_sentiment") == name).alias(name) for name in SENTIMENTS],
        net_promoter_score(),
    )


def by_sentiment(reviews: DataFrame) -> DataFrame:
    """Compute review count, comment rate, score, response time and on-time rate per sentiment."""
    measures = {
        "comment_rate": rate("has_comment"),
        "avg_score": avg("review_score"),
        "avg_response_hours": avg("response_time_hours"),
        "on_time_rate": rate("is_on_time"),
    }
    return (
        reviews.groupBy("review_sentiment")
        .agg(
            count("*").alias("reviews"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .select(
            "review_sentiment", "reviews", share("reviews").alias("share"), *measures
        )
    )


def delay_correlation(reviews: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of score and delay, per customer state and overall."""
    score = col("review_score")
    delay = col("delay_days")
    # ``corr`` raises an error on a constant column in ANSI mode.
    both_vary = (F.min(score) < F.max(score)) & (F.min(delay) < F.max(delay))
    pearson = safe_divide(
        covar_pop(score, delay), stddev_pop(score) * stddev_pop(delay)
    )
    measures = {
        "reviews": count("*"),
        "correlation": when(both_vary, pearson),
        "avg_score_on_time": avg(when(delay <= 0, score)),
        "avg_score_late": avg(when(delay > 0, score)),
    }
    state_stats = (
        reviews.where(score.isNotNull() & delay.isNotNull())
        .rollup("customer_state")
        .agg(
            (grouping("customer_state") == 1).alias("is_total"),
            *[expr.alias(name) for name, expr in measures.items()],
        )
        .select("is_total", "customer_state", *measures)
    )
    return _ensure_total_row(state_stats, "is_total", True)


def _ensure_total_row(
    rollup_df: DataFrame, column: str, label: str | bool
) -> DataFrame:
    """Add the total row that a rollup omits on empty input, with zero counts and null averages."""
    total_row = rollup_df.sparkSession.range(0, 1, 1, 1).select(
        lit(label).alias(column)
    )
    count_columns = [name for name, dtype in rollup_df.dtypes if dtype == "bigint"]
    return rollup_df.join(total_row, column, "full").fillna(0, count_columns)
