"""Streaming views over order reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, floor, unix_timestamp
from pyspark.sql.streaming import DataStreamWriter

from cartlake.functions.text import clean_label
from cartlake.functions.times import HOUR, elapsed_precise, year_month
from cartlake.model.columns import RECEIVED
from cartlake.model.facts import REVIEW_PRECEDENCE, enrich_reviews
from cartlake.operators.upsert import upsert
from cartlake.sources.partitioned import PartitionedTable
from cartlake.sources.schemas import ORDER_REVIEWS
from cartlake.streaming.job import StreamJob

BAD_SCORE = 2
ALERT_HOURS = 168


class ReviewFact(StreamJob):
    """Upserts each review's latest response into the fact table, regardless of arrival order."""

    inputs = ("order_reviews",)
    columns = (
        f"{ORDER_REVIEWS.ddl},"
        " review_sentiment string, has_comment boolean, response_time_hours double"
    )

    def _writer(self, reviews: DataFrame) -> DataStreamWriter:
        month = year_month("review_creation_date")
        enriched_reviews = enrich_reviews(reviews).withColumn("creation_month", month)
        return enriched_reviews.writeStream.foreachBatch(self._merge)

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        table = PartitionedTable(
            batch_df.sparkSession, self.path, batch_df.schema, "creation_month"
        )
        upsert(table, batch_df, "review_id", REVIEW_PRECEDENCE)


class BadReviewAlerts(StreamJob):
    """Emits one alert per bad review submitted within a week of the order's delivery.

    Both streams are filtered and deduplicated before the join, so its state holds only deliveries
    and bad reviews, and each alert is appended once, regardless of which side arrives first.
    """

    inputs = ("order_updates", "order_reviews")
    columns = (
        "order_id string, delivered_at timestamp_ntz, review_id string, review_score smallint,"
        " answered_at timestamp_ntz, hours_after_delivery double"
    )

    def _writer(self, updates: DataFrame, reviews: DataFrame) -> DataStreamWriter:
        deliveries = (
            updates.where(clean_label("order_status") == "delivered")
            .selectExpr("order_id", f"{RECEIVED} AS delivered_at")
            .dropna()
            .dropDuplicates()
        )
        bad_reviews = (
            reviews.where(col("review_score") <= BAD_SCORE)
            .withColumnRenamed("review_answer_timestamp", "answered_at")
            .select("order_id", "review_id", "review_score", "answered_at")
            .dropna()
            .dropDuplicates()
        )
        # A review can only match a delivery in the same or the previous week. Adding the week to
        # the join key reduces skew from hot orders and avoids comparing events far apart in time.
        candidate_weeks = explode(
            array(_week_bucket("answered_at"), _week_bucket("answered_at") - 1)
        )
        hours = elapsed_precise("delivered_at", "answered_at", HOUR)
        alerts = (
            deliveries.withColumn("week", _week_bucket("delivered_at"))
            .join(bad_reviews.withColumn("week", candidate_weeks), ["order_id", "week"])
            .where(hours.between(0, ALERT_HOURS))
            .drop("week")
            .withColumn("hours_after_delivery", hours)
        )
        return alerts.writeStream.format("parquet").option("path", self.path)


def _week_bucket(timestamp_col: str) -> Column:
    return floor(unix_timestamp(timestamp_col) / (ALERT_HOURS * HOUR))
