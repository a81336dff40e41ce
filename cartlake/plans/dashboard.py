"""Storing the figures of the dashboard's pages and of the quality checks after a daily run."""

from cartlake import settings
from cartlake.model.tables import Tables
from cartlake.plans.outcomes import Outcome, store_each
from cartlake.quality import queries as quality
from cartlake.reports import queries as reports
from cartlake.session import overridden
from cartlake.sources.lake import Lake

PAGES = {
    "overview": (
        reports.kpi_overview,
        reports.gmv_monthly_trend,
        reports.monthly_scorecard,
    ),
    "sales": (reports.sales_breakdown, reports.top_categories, reports.gmv_by_state),
    "logistics": (
        reports.logistics_by_state_month,
        reports.delay_bucket_distribution,
        reports.worst_routes,
    ),
    "satisfaction": (
        reports.nps_by_month,
        reports.score_by_category,
        reports.score_by_sentiment,
    ),
    "sellers": (reports.seller_tier_distribution, reports.seller_ranking),
    "quality": (
        quality.order_date_nulls,
        quality.order_status_distribution,
        quality.reviews_without_comment,
        quality.products_without_category,
    ),
}

# Tables that all pages share for filtering.
SHARED_TABLES = ("dim_calendar",)


def build_dashboard(lake: Lake) -> list[Outcome]:
    """Compute every page's reports from the stored lake, as tables ``dashboard_<report>``."""
    layer = lake.layer("dashboard")
    by_name = {report.__name__: report for page in PAGES.values() for report in page}

    def store(name: str) -> int:
        if name in SHARED_TABLES:
            rows = Tables.from_lake(lake)[name]
        else:
            rows = by_name[name](lake.spark, lake.folder)
        return layer.replace(name, layer.stamped(rows))

    with overridden(lake.spark, {settings.FORMAT: lake.format}):
        return store_each(layer, [*by_name, *SHARED_TABLES], store)
