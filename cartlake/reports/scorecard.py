"""Monthly scorecard that combines all four marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if

from cartlake.functions.classes import LOWEST_TIER
from cartlake.functions.measures import money_total, rate
from cartlake.model.columns import MONTH
from cartlake.operators.frames import union_by_name
from cartlake.reports.satisfaction import net_promoter_score


def monthly_scorecard(
    calendar: DataFrame,
    sales: DataFrame,
    deliveries: DataFrame,
    reviews: DataFrame,
    seller_months: DataFrame,
) -> DataFrame:
    """Compute sales, delivery, satisfaction and seller KPIs for every month in the calendar.

    The marts are unioned rather than joined to avoid join fan-out.
    """
    combined = union_by_name(
        [
            calendar.select(MONTH),
            sales.select(MONTH, "total_gmv"),
            deliveries.select(MONTH, "delivery_time_days", "is_on_time"),
            reviews.select(MONTH, "nps_score_contribution"),
            seller_months.where("seller_id IS NOT NULL").select(MONTH, "seller_tier"),
        ]
    )
    return (
        combined.dropna(subset=MONTH)
        .groupBy(MONTH)
        .agg(
            money_total("total_gmv").alias("total_gmv"),
            count("delivery_time_days").alias("deliveries"),
            rate("is_on_time").alias("on_time_rate"),
            avg("delivery_time_days").alias("avg_delivery_days"),
            count("nps_score_contribution").alias("reviews"),
            net_promoter_score(),
            count("seller_tier").alias("active_sellers"),
            count_if(col("seller_tier") == LOWEST_TIER).alias("critical_sellers"),
        )
    )
