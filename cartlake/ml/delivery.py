"""Predict delivery lead times and late-delivery risk.

The models train on past deliveries and score either open orders or, for evaluation, deliveries
purchased since a cut-off. The only post-purchase information used about a scored order is how long
an open order has been waiting.
"""

from datetime import datetime

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expm1,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cartlake.functions.geo import shipping_distance_km
from cartlake.functions.times import DAY, elapsed, timestamp_ntz_literal
from cartlake.model.columns import PROMISED, PURCHASED, RECEIVED
from cartlake.model.facts import is_valid_delivery
from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import materialize, materialize_with_metric

_REGULARIZATION = 0.001

# Cap on log-scale predictions, so that converting back to days cannot overflow a double.
_MAX_LOG_VALUE = 700.0

# Number of snapshots taken of each training order between its purchase and its promised date.
_LOOKS = 4

# Keys whose historical on-time performance is predictive of the next delivery.
_HISTORY_KEYS = ("seller_id", "customer_state")
# Smoothing prior: a key's history needs many more deliveries than this to get full weight.
_PRIOR_DELIVERIES = 5
# Number of folds for the training rows. Rows to be predicted go in one extra fold.
_FOLDS = 5


def predict_late_risk(deliveries: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the late probability and actual outcome of each delivery purchased since ``cut_off``.

    The probability defaults to 0.5 if there is no training data.
    """
    labeled = _split_at_cut_off(deliveries.where("delay_days IS NOT NULL"), cut_off)
    scored = _fit_and_score(
        _prepare_examples(labeled),
        _build_late_classifier(),
        _late_label(),
        untrained=lit(0.0),
    )
    return scored.select(
        "order_id", "is_late", _sigmoid(col("score")).alias("late_probability")
    )


def predict_open_order_risk(
    orders: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Predict the probability that each order open at ``as_of`` misses its promised date.

    ``orders`` holds sales orders with their seller and the seller and customer coordinates.
    ``as_of`` defaults to the latest purchase time. Overdue orders get probability 1. The rest are
    scored from earlier orders at a similar point in their wait, whether delivered since or not.
    """
    as_of_ts = timestamp_ntz_literal(
        as_of or orders.agg(F.max(PURCHASED)).first()[0] or datetime.min
    )
    is_undelivered = col(RECEIVED).isNull() & (col("order_status") != "delivered")
    placed_orders = orders.dropna(subset=PROMISED).where(col(PURCHASED) <= as_of_ts)
    has_arrived = col(RECEIVED) <= as_of_ts
    orders_as_of = placed_orders.where(
        is_undelivered | is_valid_delivery()
    ).withColumns(
        {
            "is_past": col(PROMISED) < as_of_ts,
            "delivery_time_days": when(has_arrived, col("delivery_time_days")),
            "is_on_time": when(has_arrived, col("is_on_time")).otherwise(False),
        }
    )
    promised_days = col("estimated_delivery_days")
    waited_days = elapsed(PURCHASED, as_of_ts, DAY).alias("waited_days")
    features_df, features, _ = _build_features(
        _prepare_examples(orders_as_of, promised_days, waited_days)
    )

    # Each past order yields one training example per snapshot at which it was still undelivered.
    jitter = pmod(xxhash64("order_id"), lit(1_000)) / 1_000
    snapshots = (
        features_df.where("is_past")
        .withColumn("look", explode(sequence(lit(0), lit(_LOOKS - 1))))
        .withColumn("waited_days", promised_days * (col("look") + jitter) / _LOOKS)
        .where("coalesce(delivery_time_days > waited_days, true)")
    )
    wait_ratio = zeroifnull(try_divide("waited_days", promised_days))
    features += [wait_ratio, wait_ratio**2, log1p(greatest("waited_days", lit(0.0)))]
    score = (
        lit(0.0)
        if snapshots.isEmpty()
        else _fit(snapshots, features, _build_late_classifier(), _late_label())
    )
    risk = (
        when(col("is_past"), 1.0).otherwise(_sigmoid(score)).alias("late_probability")
    )
    return features_df.where("delivery_time_days IS NULL").select(
        "order_id",
        *_HISTORY_KEYS,
        "waited_days",
        col("is_past").alias("is_overdue"),
        risk,
    )


def predict_lead_times(deliveries: DataFrame, cut_off: datetime) -> DataFrame:
    """Return the predicted and actual lead time of each delivery purchased since ``cut_off``.

    Fitting on a log scale targets the typical lead time and limits the effect of outliers such as
    lost parcels. Falls back to the promised lead time if there is no training data.
    """
    scored = _fit_and_score(
        _prepare_examples(_split_at_cut_off(deliveries, cut_off)),
        LinearRegression(regParam=_REGULARIZATION, solver="normal"),
        label=col("log_days"),
        untrained=zeroifnull("log_promised_days"),
    )
    days = expm1(least(greatest("score", lit(0.0)), lit(_MAX_LOG_VALUE)))
    return scored.select("order_id", "delivery_time_days", days.alias("predicted_days"))


def _split_at_cut_off(deliveries: DataFrame, cut_off: datetime) -> DataFrame:
    """Flag deliveries as train (``is_past``) or test, dropping those in progress at the cut-off."""
    is_train = col(RECEIVED) < timestamp_ntz_literal(cut_off)
    is_test = col(PURCHASED) >= timestamp_ntz_literal(cut_off)
    return deliveries.where(is_train | is_test).withColumn("is_past", is_train)


def _build_late_classifier() -> Estimator:
    return LogisticRegression(family="binomial", regParam=_REGULARIZATION, tol=1e-4)


def _late_label() -> Column:
    return col("is_late").cast("double")


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def _prepare_examples(orders: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select each order's model inputs and labels. Rows flagged ``is_past`` are training data."""
    is_train = col("is_past")
    return orders.select(
        "order_id",
        "delivery_time_days",
        "seller_state",
        *_HISTORY_KEYS,
        is_train,
        shipping_distance_km().alias("km"),
        (~col("is_on_time")).alias("is_late"),
        log1p("delivery_time_days").alias("log_days"),
        log1p("estimated_delivery_days").alias("log_promised_days"),
        when(is_train, pmod(F.hash("order_id"), _FOLDS))
        .otherwise(_FOLDS)
        .alias("fold"),
        *extra_cols,
    )


def _fit_and_score(
    examples: DataFrame, estimator: Estimator, label: Column, untrained: Column
) -> DataFrame:
    """Fit a linear model on the training rows and return the test rows with their ``score``."""
    features_df, features, train_count = _build_features(examples)
    score = (
        _fit(features_df.where("is_past"), features, estimator, label)
        if train_count
        else untrained
    )
    return features_df.where("NOT is_past").withColumn("score", score)


def _build_features(examples: DataFrame) -> tuple[DataFrame, list[Column], int]:
    """Return the examples joined to their history, the features, and the training row count."""
    examples, train_count = materialize_with_metric(examples, count_if("is_past"))
    features_df = examples
    features = _shipment_features()
    for key in _HISTORY_KEYS:
        history = materialize(
            _compute_out_of_fold_history(examples.where("is_past"), key)
        )
        features_df = join_dimension(features_df, history, key, keys_from=examples)
        features += _history_features(key)
    return features_df, features, train_count


def _fit(
    examples: DataFrame, features: list[Column], estimator: Estimator, label: Column
) -> Column:
    """Fit a linear model on the examples and return its score as a column expression."""
    vector = array_to_vector(array(*features))
    model = estimator.fit(
        examples.select(vector.alias("features"), label.alias("label"))
    )
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum((feature * weight for feature, weight in terms), lit(model.intercept))


def _shipment_features() -> list[Column]:
    """Build shipment features, imputing nulls as 0 with an indicator the model can learn from."""
    is_same_state = coalesce(col("seller_state") == col("customer_state"), lit(False))
    return [
        zeroifnull("km"),
        sqrt(zeroifnull("km")),
        isnull("km").cast("double"),
        zeroifnull("log_promised_days"),
        isnull("log_promised_days").cast("double"),
        is_same_state.cast("double"),
    ]


def _compute_out_of_fold_history(train_df: DataFrame, key: str) -> DataFrame:
    """Aggregate log-scale overruns of the promised lead time per ``key``, omitting each fold in turn.

    A training row uses the statistics that exclude its own fold, which prevents target leakage.
    """

    def aggregate_out_of_fold(fold: int) -> Column:
        overrun = when(col("fold") != fold, col("log_days") - col("log_promised_days"))
        return struct(
            F.sum(overrun).alias("overrun"), count(overrun).alias("deliveries")
        )

    fold_stats = array(*[aggregate_out_of_fold(fold) for fold in range(_FOLDS + 1)])
    return train_df.groupBy(key).agg(fold_stats.alias(f"{key}_records"))


def _history_features(key: str) -> list[Column]:
    """Return the out-of-fold mean overrun, shrunk toward 0, and the weight of the prior."""
    stats = col(f"{key}_records")[col("fold")]
    smoothed_count = zeroifnull(stats["deliveries"]) + _PRIOR_DELIVERIES
    return [
        zeroifnull(stats["overrun"]) / smoothed_count,
        _PRIOR_DELIVERIES / smoothed_count,
    ]
