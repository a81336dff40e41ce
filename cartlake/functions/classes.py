"""Business rules for classifying reviews, deliveries and sellers.

Each rule returns the first matching class. Null values fall back to the last class.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, when

from cartlake.functions.columns import ColumnLike, as_column

# Minimum score for each review class.
SENTIMENTS = {"positive": 4, "neutral": 3, "negative": None}
NPS_CLASSES = {"promoter": 5, "passive": 4, "detractor": None}

# Points per review for each class. The net promoter score is the mean of these points.
NPS_POINTS = {"promoter": 100, "passive": 0, "detractor": -100}

# Maximum delay in days for each bucket, keyed by dashboard label.
DELAY_BUCKETS = {
    "7+ dias adiantado": -7,
    "no prazo": 0,
    "até 3 dias de atraso": 3,
    "4 a 7 dias de atraso": 7,
    "mais de 7 dias de atraso": None,
}

# Minimum mean score and on-time rate for each seller tier, keyed by dashboard label.
SELLER_TIERS = {
    "Excelente": (4.5, 0.9),
    "Bom": (4.0, 0.75),
    "Regular": (3.0, None),
    "Crítico": (None, None),
}
LOWEST_TIER = list(SELLER_TIERS)[-1]

# Depending on summation order, floating-point error can put a mean of means just below a
# threshold it should equal. This tolerance keeps a seller's tier stable between runs.
_FLOAT_TOLERANCE = 1e-10


def _build_case_when(cases: Iterable[tuple[Column, str | int]]) -> Column:
    (condition, value), *middle_cases, (_, default) = cases
    case_expr = when(condition, value)
    for condition, value in middle_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def _meets_threshold(value: ColumnLike, threshold: float | None) -> Column:
    return lit(True) if threshold is None else as_column(value) >= threshold


def sentiment(score: ColumnLike) -> Column:
    """Classify a review score as positive, neutral or negative."""
    return _build_case_when(
        (_meets_threshold(score, min_score), label)
        for label, min_score in SENTIMENTS.items()
    )


def nps_class(score: ColumnLike) -> Column:
    """Classify a review score as promoter, passive or detractor."""
    return _build_case_when(
        (_meets_threshold(score, min_score), label)
        for label, min_score in NPS_CLASSES.items()
    )


def nps_points(score: ColumnLike) -> Column:
    """Return a review score's contribution to the net promoter score."""
    return _build_case_when(
        (_meets_threshold(score, min_score), NPS_POINTS[label])
        for label, min_score in NPS_CLASSES.items()
    )


def delay_bucket(delay_days: ColumnLike) -> Column:
    """Return the bucket label for a delivery delay."""
    delay = as_column(delay_days)
    return _build_case_when(
        (delay <= max_days, label) for label, max_days in DELAY_BUCKETS.items()
    )


def seller_tier(mean_score: ColumnLike, on_time_rate: ColumnLike) -> Column:
    """Assign a seller tier based on mean review score and on-time rate."""
    score = as_column(mean_score) + _FLOAT_TOLERANCE
    return _build_case_when(
        (
            _meets_threshold(score, min_score)
            & _meets_threshold(on_time_rate, min_rate),
            label,
        )
        for label, (min_score, min_rate) in SELLER_TIERS.items()
    )


def delivery_route(seller_state: ColumnLike, customer_state: ColumnLike) -> Column:
    """Build the seller-to-customer route label, omitting null states."""
    return concat_ws(" → ", seller_state, customer_state)
