"""Extract topics from negative reviews.

Most words in complaints are just as common in positive reviews and yield uninformative topics. The
vocabulary is therefore limited to complaint-specific words before latent Dirichlet allocation (LDA).
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    lit,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from cartlake.functions.measures import share
from cartlake.functions.text import fold
from cartlake.ml.words import NEGATION_PREFIX, with_terms
from cartlake.operators.frames import get_top_n_per_group
from cartlake.operators.joins import join_dimension
from cartlake.sources.scratch import materialize, materialize_with_metric

NUM_TOPICS = 6
TERMS_PER_TOPIC = 6

# Thresholds for a complaint word: its lift (rate in complaints over rate in positive reviews), and
# the z-score of its complaint count against the count expected by chance.
_MIN_LIFT = 2
_MIN_Z_SCORE = 3

# Complaint words are hashed into this many features, and each LDA iteration uses all complaints.
_NUM_FEATURES = 1 << 15
_LDA_ITERATIONS = 10


def topics_by_category(
    reviews: DataFrame, main_categories: DataFrame, topics: int = NUM_TOPICS
) -> DataFrame:
    """Extract topics from negative reviews and compute their share per main order category.

    Each complaint is assigned to its dominant topic, and ``topic_terms`` lists that topic's most
    distinctive words. Complaints without any complaint word get a null topic.
    """
    comments, (complaint_count, positive_count) = materialize_with_metric(
        _prepare_comments(reviews),
        expr("struct(count_if(is_complaint), count_if(NOT is_complaint))"),
    )
    vocabulary = materialize(
        _select_complaint_words(comments, max(complaint_count, 1), positive_count)
    )
    complaints, non_empty_count = materialize_with_metric(
        _filter_to_vocabulary(comments.where("is_complaint"), vocabulary),
        count_if(size("words") > 0),
    )
    if non_empty_count:
        assignments = materialize(_assign_topics(complaints, topics))
    else:
        assignments = complaints.withColumn("topic_id", lit(None).cast("int"))
    return (
        join_dimension(assignments, main_categories, "order_id")
        .groupBy(col("main_category").alias("category"), "topic_id")
        .agg(count("*").alias("reviews"))
        .join(_label_topics(assignments), "topic_id", "left")
        .select("category", "topic_id", "topic_terms", "reviews")
        .withColumn("share", share("reviews", "category"))
    )


def _prepare_comments(reviews: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` of each comment with a positive or negative review score."""
    non_neutral_reviews = reviews.where(
        "has_comment AND review_score IS NOT NULL AND review_sentiment <> 'neutral'"
    )
    return with_terms(non_neutral_reviews).selectExpr(
        "review_id",
        "order_id",
        "review_sentiment = 'negative' AS is_complaint",
        "array_distinct(terms) AS terms",
    )


def _select_complaint_words(
    comments: DataFrame, complaint_count: int, positive_count: int
) -> DataFrame:
    """Select each ``word`` significantly overrepresented in complaints, excluding stop words."""
    doc_freqs = (
        comments.select("is_complaint", explode("terms").alias("word"))
        .groupBy("word")
        .agg(count_if("is_complaint").alias("complaints"), count("*").alias("comments"))
    )
    stop_words = fold(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    is_stop_word = array_contains(
        split(stop_words, " "), replace("word", lit(NEGATION_PREFIX))
    )

    complaint_freq = col("complaints")
    positive_freq = col("comments") - col("complaints")
    has_min_lift = complaint_freq / complaint_count >= _MIN_LIFT * positive_freq / max(
        positive_count, 1
    )
    base_rate = complaint_count / (complaint_count + positive_count)
    expected = col("comments") * base_rate
    is_significant = complaint_freq >= expected + _MIN_Z_SCORE * sqrt(
        expected * (1 - base_rate)
    )
    return doc_freqs.where(has_min_lift & is_significant & ~is_stop_word).select("word")


def _filter_to_vocabulary(complaints: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Drop out-of-vocabulary terms from each complaint, keeping complaints left with none."""
    terms = complaints.select(
        "review_id", "order_id", explode_outer("terms").alias("word")
    )
    return (
        join_dimension(terms, vocabulary.withColumn("known", col("word")), "word")
        .groupBy("review_id", "order_id")
        .agg(collect_list("known").alias("words"))
    )


def _assign_topics(complaints: DataFrame, topics: int) -> DataFrame:
    """Fit an LDA model and add each complaint's dominant ``topic_id``."""
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, inputCol="words", outputCol="features"
    )
    features_df = hashing_tf.transform(complaints)
    lda = LDA(
        k=topics,
        maxIter=_LDA_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=1,
    )
    scored = lda.fit(features_df).transform(features_df)
    scored = scored.withColumn("mix", vector_to_array("topicDistribution"))
    return scored.select(*complaints.columns, _dominant_topic("mix").alias("topic_id"))


def _label_topics(assignments: DataFrame) -> DataFrame:
    """Build ``topic_terms`` from the top words that are frequent in a topic and rare in others."""
    topic_words = assignments.select(
        "topic_id", explode("words").alias("word")
    ).groupBy("topic_id", "word")
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = topic_words.count().withColumn("telling", col("count") * exclusivity**2)
    top_terms = get_top_n_per_group(
        scored, ["topic_id"], TERMS_PER_TOPIC, desc("telling"), "word"
    )
    relevant_terms_expr = (
        "filter(ranked, term -> term.telling >= ranked[0].telling / 10)"
    )
    return (
        top_terms.groupBy("topic_id")
        .agg(
            expr("sort_array(collect_list(struct(position, word, telling))) AS ranked")
        )
        .selectExpr(
            "topic_id", f"array_join({relevant_terms_expr}.word, ' ') AS topic_terms"
        )
    )


def _dominant_topic(distribution_col: str) -> Column:
    """Return the argmax topic, referencing the column once to avoid rerunning costly inference."""
    entries = transform(
        distribution_col,
        lambda weight, topic: when(weight > 0, struct(weight, topic.alias("topic"))),
    )
    return array_max(entries)["topic"]
