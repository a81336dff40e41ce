"""Classify review sentiment from the comment text."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    lit,
    sort_array,
    when,
)

from cartlake.functions.times import timestamp_ntz_literal
from cartlake.ml.words import with_terms
from cartlake.sources.scratch import materialize_with_metric

_NUM_FEATURES = 1 << 16
# Most hash buckets are empty, so the default smoothing of 1 would outweigh the observed counts.
_SMOOTHING = 0.01


def predict_sentiments(reviews: DataFrame, cut_off: datetime) -> DataFrame:
    """Predict the sentiment of comments since ``cut_off`` and flag mismatches with the score.

    Trains a naive Bayes model on reviews created before ``cut_off``. Every comment is predicted
    as neutral if there is no training data.
    """
    is_train = col("is_past")
    train_labels = sort_array(collect_set(when(is_train, col("review_sentiment"))))
    comments, labels = materialize_with_metric(
        _prepare_comments(reviews, cut_off), train_labels
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    comments = hashing_tf.transform(comments)

    test_df = comments.where(~is_train)
    prediction = lit("neutral")
    if labels:
        label = array_position(lit(labels), col("review_sentiment")) - 1
        train_df = comments.where(is_train).withColumn("label", label)
        test_df = NaiveBayes(smoothing=_SMOOTHING).fit(train_df).transform(test_df)
        prediction = lit(labels)[col("prediction").cast("int")]
    return test_df.select(
        "review_id",
        "review_sentiment",
        prediction.alias("predicted_sentiment"),
        (prediction != col("review_sentiment")).alias("disagrees"),
    )


def _prepare_comments(reviews: DataFrame, cut_off: datetime) -> DataFrame:
    """Tokenize the reviews that have an id, a creation date, a comment and a valid score."""
    dated_reviews = reviews.dropna(subset=["review_id", "review_creation_date"])
    return with_terms(
        dated_reviews.where("has_comment AND review_score BETWEEN 1 AND 5")
    ).select(
        "review_id",
        "review_sentiment",
        (col("review_creation_date") < timestamp_ntz_literal(cut_off)).alias("is_past"),
        "terms",
    )
