"""Tests for the ML models: holdout accuracy, data leakage and valid output on edge-case data.

The review comments and city names in this file are synthetic.
"""

import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import chain

import numpy as np
import pytest

from cartlake.ml import cities, freight, queries, recommendations, sentiment, topics
from cartlake.ml.queries import CUT_OFF
from cartlake.model.columns import PERSON, PROMISED, PURCHASED, RECEIVED
from cartlake.model.facts import fact_reviews
from cartlake.session import run_concurrently, create_summary_df
from cartlake.sources.schemas import SOURCE_TABLES
from tests.support import (
    SQL,
    assert_same_rows,
    assert_valid_clusters,
    get_dataset_path,
    frame,
    run_duckdb_query,
    collect_sorted_tuples,
    write_sources,
)


def get_deliveries_after_cutoff(source_dir):
    rows = run_duckdb_query(source_dir, SQL["mart_delivery"])
    return [row for row in rows if row["order_purchase_timestamp"] >= CUT_OFF]


def test_late_risk_scores_all_labeled_deliveries_and_meets_auc_threshold(
    spark, source_dir, sample_dir
):
    predictions = collect_sorted_tuples(queries.late_delivery_risk(spark, source_dir))
    assert [row[:2] for row in predictions] == sorted(
        (row["order_id"], not row["is_on_time"])
        for row in get_deliveries_after_cutoff(source_dir)
        if row["is_on_time"] is not None
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    if source_dir == sample_dir:
        late_scores, on_time_scores = (
            [p for _, is_late, p in predictions if is_late == label] for label in (1, 0)
        )
        assert (np.array(late_scores)[:, None] > on_time_scores).mean() >= 0.8


def test_open_order_risk_backtest_meets_auc_and_calibration_thresholds(spark):
    source_dir = get_dataset_path("sf0.1")
    orders = run_duckdb_query(source_dir, SQL["sales_orders"])

    def run_backtest(as_of):
        outcomes = {
            order["order_id"]: (order[PROMISED] < as_of, not order["is_on_time"])
            for order in orders
            if order[PROMISED] and order[PURCHASED] and order[PURCHASED] <= as_of
            if (order["order_status"] == "delivered") == bool(order[RECEIVED])
            if (order[RECEIVED] or datetime.max) > as_of
        }
        predictions = queries.open_order_risk(spark, source_dir, as_of)
        risks = dict(collect_sorted_tuples(predictions, "order_id", "late_probability"))
        assert risks.keys() == outcomes.keys()
        assert all(
            (risks[order_id] == 1) == overdue
            for order_id, (overdue, _) in outcomes.items()
        )
        return [
            (risks[order_id], is_late)
            for order_id, (overdue, is_late) in outcomes.items()
            if not overdue
        ]

    as_of_dates = [datetime(2023, month, 15, 12) for month in (8, 9, 10)]
    scores, labels = np.array(
        sorted(chain(*run_concurrently(spark, run_backtest, as_of_dates)))
    ).T
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() >= 0.8
    for tercile in np.array_split(np.arange(len(scores)), 3):
        assert scores[tercile].mean() == pytest.approx(labels[tercile].mean(), abs=0.05)


def test_lead_time_model_scores_all_deliveries_and_beats_median_baseline(
    spark, source_dir, sample_dir
):
    predictions = collect_sorted_tuples(
        queries.delivery_time_prediction(spark, source_dir)
    )
    assert [row[:2] for row in predictions] == sorted(
        (row["order_id"], row["delivery_time_days"])
        for row in get_deliveries_after_cutoff(source_dir)
    )
    assert all(0 <= predicted < np.inf for *_, predicted in predictions)
    if source_dir == sample_dir:
        actual, predicted = np.array([row[1:] for row in predictions]).T
        assert (
            abs(actual - predicted).mean()
            <= 0.75 * abs(actual - statistics.median(actual)).mean()
        )


@pytest.mark.parametrize(
    "model", [queries.late_delivery_risk, queries.delivery_time_prediction]
)
def test_post_purchase_data_does_not_leak_into_predictions(spark, tmp_path, model):
    source_dir = get_dataset_path("sf0.001")
    rows_by_table = {
        table: run_duckdb_query(source_dir, f"FROM {table}") for table in SOURCE_TABLES
    }
    before = model(spark, write_sources(tmp_path / "before", **rows_by_table))
    scored_order_ids = {
        row["order_id"] for row in get_deliveries_after_cutoff(source_dir)
    }
    for order in rows_by_table["shop_orders"]:
        if order["order_id"] in scored_order_ids:
            order["order_delivered_customer_date"] += timedelta(days=30)
            order["order_approved_at"] = order["order_delivered_carrier_date"] = None
    after = model(spark, write_sources(tmp_path / "after", **rows_by_table))
    assert_same_rows(after.drop(after.columns[1]), before.drop(before.columns[1]))


def test_delivery_models_handle_training_data_without_late_orders(spark, tmp_path):
    orders = [
        (
            f"o{month}",
            None,
            "delivered",
            f"2023-{month}-01",
            None,
            None,
            *[f"2023-{month}-09"] * 2,
        )
        for month in ("01", "02", "08")
    ]
    folder = write_sources(tmp_path, shop_orders=orders)
    assert collect_sorted_tuples(queries.late_delivery_risk(spark, folder)) == [
        ("o08", False, 0.0)
    ]
    assert collect_sorted_tuples(queries.delivery_time_prediction(spark, folder)) == [
        ("o08", 8, pytest.approx(8))
    ]


def test_sentiment_scores_holdout_comments_and_beats_majority_baseline(
    spark, source_dir, sample_dir
):
    predictions = collect_sorted_tuples(
        queries.comment_sentiment_model(spark, source_dir)
    )
    assert [row[:2] for row in predictions] == sorted(
        (row["review_id"], row["review_sentiment"])
        for row in run_duckdb_query(source_dir, SQL["fact_reviews"])
        if row["review_id"]
        and row["has_comment"]
        and row["review_score"] in range(1, 6)
        if row["review_creation_date"] and row["review_creation_date"] >= CUT_OFF
    )
    assert all(
        is_mismatch == (actual != predicted)
        for _, actual, predicted, is_mismatch in predictions
    )
    if source_dir == sample_dir:
        majority_count = max(Counter(row[1] for row in predictions).values())
        assert sum(not row[3] for row in predictions) >= majority_count + 0.05 * len(
            predictions
        )


def test_sentiment_handles_negation_and_does_not_truncate_long_text(spark):
    train_examples = [(5, "chegou, bom"), (1, "não chegou, ruim")] * 3
    holdout_examples = [(1, "CHEGOU"), (5, "NÃO CHEGOU"), (5, ". " * 10_000 + "ruim")]
    rows = [
        (f"{created_at} {index}", None, score, None, text, created_at)
        for created_at, examples in (
            ("2023-01-01", train_examples),
            ("2023-08-01", holdout_examples),
        )
        for index, (score, text) in enumerate(examples)
    ]
    reviews = fact_reviews(frame(spark, "order_reviews", rows))
    predictions = collect_sorted_tuples(sentiment.predict_sentiments(reviews, CUT_OFF))
    assert [row[2] for row in predictions] == ["positive", "negative", "negative"]


def test_topics_account_for_every_complaint(spark, source_dir):
    actual = queries.complaint_topics(spark, source_dir).collect()
    expected = Counter(
        row["main_category"]
        for row in run_duckdb_query(source_dir, SQL["mart_satisfaction"])
        if row["has_comment"]
        and row["review_score"] is not None
        and row["review_score"] <= 2
    )
    assert (
        sum((Counter({row.category: row.reviews}) for row in actual), Counter())
        == expected
    )
    assert all(row.share == row.reviews / expected[row.category] for row in actual)


def test_topics_separate_distinct_themes_and_exclude_common_terms(spark):
    themes = {
        "late": "entrega atrasada, rastreio parado",
        "broken": "a tampa rachada e o vidro",
    }
    comments = [(name, 1, text) for name, text in themes.items()] + [
        ("late", 5, "tudo perfeito")
    ]
    rows = [
        (str(index), order_id, score, "Comprei ontem", text)
        for index, (order_id, score, text) in enumerate(
            comments * 50 + [("mute", 2, "e o ?")]
        )
    ]
    categories = [(name, name) for name in (*themes, "mute")]
    actual = topics.topics_by_category(
        fact_reviews(frame(spark, "order_reviews", rows)),
        create_summary_df(spark, categories, "order_id string, main_category string"),
        topics=2,
    )
    assert [
        (category, terms and sorted(terms.split()), review_count)
        for category, terms, review_count in collect_sorted_tuples(
            actual, "category", "topic_terms", "reviews"
        )
    ] == [
        ("broken", ["rachada", "tampa", "vidro"], 50),
        ("late", ["atrasada", "entrega", "parado", "rastreio"], 50),
        ("mute", None, 1),
    ]


def test_rarest_term_in_large_vocabulary_still_yields_a_topic(spark):
    large_vocab_text = " ".join(f"defeito{n}" for n in range(21_000))
    comments = [("flood", 1, large_vocab_text)] * 3 + [("rare", 1, "enferrujado")] * 2
    comments += [("content", 5, "bom")] * 60
    rows = [
        (str(n), order_id, score, None, text)
        for n, (order_id, score, text) in enumerate(comments)
    ]
    actual = topics.topics_by_category(
        fact_reviews(frame(spark, "order_reviews", rows)),
        create_summary_df(
            spark, [("rare", "rare")], "order_id string, main_category string"
        ),
    )
    assigned_topics = actual.dropna(subset="topic_id")
    assert collect_sorted_tuples(assigned_topics, "category", "reviews") == [
        (None, 3),
        ("rare", 2),
    ]


def split_purchases_at_cutoff(source_dir):
    """Split each customer's products into train (before the cutoff) and holdout (on or after)."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in run_duckdb_query(source_dir, SQL["sales_lines"]):
        customer = line["customer_unique_id"]
        product = line["product_id"]
        if customer and product and line["order_purchase_timestamp"]:
            (train if line["order_purchase_timestamp"] < CUT_OFF else holdout)[
                customer
            ].add(product)
    return train, holdout


def get_recommendations(spark, source_dir):
    recommended = defaultdict(list)
    for customer, rank, product in collect_sorted_tuples(
        queries.product_recommendations(spark, source_dir)
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    return recommended


def test_recommends_five_unpurchased_products_per_customer_when_available(
    spark, source_dir
):
    train, _ = split_purchases_at_cutoff(source_dir)
    catalog = set().union(*train.values())
    recommended = get_recommendations(spark, source_dir)
    assert set(recommended) <= set(train)
    for customer, purchased in train.items():
        assert set(recommended[customer]) <= catalog - purchased
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]))
            == min(5, len(catalog - purchased))
        )


def test_recommends_lower_ranked_products_when_top_candidates_are_purchased(
    spark, as_if_large
):
    """Every basket ends with "hub"; "collector" already has its top 40 co-purchases, out of 43."""
    baskets = {
        f"{n} {copy}": [f"p{n:02}"] for n in range(43) for copy in range(1 + (n < 42))
    }
    baskets["collector"] = [f"p{n:02}" for n in range(40)]
    lines = [
        (customer, *line)
        for customer, basket in baskets.items()
        for line in enumerate([*basket, "hub"])
    ]
    lines += [(f"loner {n}", 0, "bestseller" if n else "rarity") for n in range(9)]
    orders = frame(
        spark,
        "shop_orders",
        {(customer, customer, None, "2023-01-01") for customer, *_ in lines},
    )
    actual = recommendations.recommend(
        orders.withColumnRenamed("customer_id", PERSON),
        frame(spark, "order_items", lines),
    )
    recommended = [
        product
        for customer, _, product in collect_sorted_tuples(actual)
        if customer == "collector"
    ]
    assert recommended == ["p40", "p41", "p42", "bestseller", "rarity"]


def test_recommendations_beat_popularity_baseline(spark):
    train, holdout = split_purchases_at_cutoff(get_dataset_path("sf0.1"))
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    ranked_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    repeat_customers = train.keys() & holdout.keys()
    baseline = {
        customer: [p for p in ranked_products if p not in train[customer]][:5]
        for customer in repeat_customers
    }

    def count_hits(recommended):
        return sum(
            not holdout[customer].isdisjoint(recommended[customer])
            for customer in repeat_customers
        )

    assert count_hits(
        get_recommendations(spark, get_dataset_path("sf0.1"))
    ) >= 2 * count_hits(baseline)


def test_freight_tariff_matches_numpy_least_squares(spark, source_dir):
    rows = [
        list(row.values())
        for row in run_duckdb_query(source_dir, SQL["freight_observations"])
    ]
    expected = [None] * 5
    if rows:
        design_matrix = np.c_[np.ones(len(rows)), np.array(rows)[:, :3]]
        target = np.array(rows)[:, 3]
        coefficients, [residual], *_ = np.linalg.lstsq(design_matrix, target)
        expected = pytest.approx(
            [*coefficients, 1 - residual / (target.var() * len(rows))]
        )
    [(count, *actual)] = collect_sorted_tuples(
        queries.freight_cost_model(spark, source_dir)
    )
    assert (count, actual) == (len(rows), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(n, n * n, 0.1, n) for n in range(9)], [None] * 5),
        ([(n, n * n, 0.3 * n + 0.7, n) for n in range(9)], [None] * 5),
        ([(n, n * n, n**3, n) for n in range(3)], [None] * 5),
        ([(n, n * n, n**3, 7) for n in range(9)], [7, 0, 0, 0, None]),
    ],
    ids=["constant distance", "collinear", "too few", "constant freight"],
)
def test_freight_tariff_handles_degenerate_inputs(spark, rows, expected):
    observations = create_summary_df(
        spark, rows, "kg double, litres double, km double, freight double"
    )
    assert collect_sorted_tuples(freight.fit_freight_tariff(observations)) == [
        (len(rows), *expected)
    ]


def test_delivery_zones_cover_all_geolocated_orders(spark, source_dir):
    points = run_duckdb_query(source_dir, SQL["zip_points"])
    geolocated_zips = {
        row["zip_code_prefix"] for row in points if None not in (row["lat"], row["lng"])
    }
    lines = run_duckdb_query(source_dir, SQL["sales_lines"])
    zip_by_order = {
        line["order_id"]: line["customer_zip_code_prefix"] for line in lines
    }
    actual = collect_sorted_tuples(queries.delivery_zones(spark, source_dir))
    assert {row[0]: row[3] for row in actual} == Counter(
        z for z in zip_by_order.values() if z in geolocated_zips
    )
    assert_valid_clusters([row[1:] for row in actual])


def test_robust_centres_cover_all_points_and_match_or_beat_coordinate_medians(
    spark, source_dir
):
    points_by_zip = defaultdict(list)
    for zip_code, lat, lng, *_ in map(
        dict.values, run_duckdb_query(source_dir, "FROM geolocation")
    ):
        if None not in (zip_code, lat, lng):
            points_by_zip[zip_code.rjust(5, "0")[:5]].append(complex(lat, lng))
    actual = collect_sorted_tuples(queries.zip_robust_centres(spark, source_dir))
    assert [row[:2] for row in actual] == sorted(
        (key, len(points)) for key, points in points_by_zip.items()
    )
    for zip_code, _, lat, lng, mean_distance in actual:
        points = np.array(points_by_zip[zip_code])
        coordinate_median = complex(np.median(points.real), np.median(points.imag))
        assert mean_distance == pytest.approx(abs(points - complex(lat, lng)).mean())
        assert mean_distance <= 1.01 * abs(points - coordinate_median).mean() + 1e-6


def test_city_mapping_merges_variants_and_keeps_distinct_cities(spark, as_if_large):
    variants = [
        "SAO JOAO",
        "são  joão\t",
        "são-joão",
        " são joão, distrito norte",
        "são joão - sp",
        "sao jooao",
    ]
    customers = [(f"c{n}", None, "1001", city, "sp") for n, city in enumerate(variants)]
    sellers = [
        ("s1", "2", "são joãa", "SP"),
        ("s2", "1001", "alta", None),
        ("s3", "1001", " "),
    ]
    actual = cities.build_city_name_mapping(
        frame(spark, "customers", customers),
        frame(spark, "sellers", [*sellers, ("s4",)]),
        frame(spark, "geolocation", [("01001", 0.0, 0.0, "são joão", "SP")] * 30),
    )
    assert dict(collect_sorted_tuples(actual, "city", "canonical_city")) == {
        **dict.fromkeys([*variants, "são joão"], "São João"),
        "são joãa": "São Joãa",
        "alta": "Alta",
        " ": None,
    }
    assert collect_sorted_tuples(actual.groupBy().sum()) == [(6, 3, 30)]
