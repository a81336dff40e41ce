"""Edge-case tests for the cleaning functions and business classification rules."""

import pytest
from pyspark.sql.functions import col, struct

from cartlake.functions import classes, geo, measures, text, times
from cartlake.session import create_summary_df


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against ``(*inputs, expected)`` cases."""

    def assert_cases(expression, schema, cases):
        input_df = create_summary_df(spark, [case[:-1] for case in cases], schema)
        actual = [value for (value,) in input_df.select(expression).collect()]
        assert actual == [case[-1] for case in cases]

    return assert_cases


def test_clean_zip_pads_or_truncates_without_trimming(check):
    cases = [
        ("123", "00123"),
        ("12345-678", "12345"),
        (" 123", "0 123"),
        ("", "00000"),
        (None, None),
    ]
    check(text.clean_zip("x"), "x string", cases)


def test_clean_city_treats_only_spaces_as_word_boundaries(check):
    cases = [
        ("  são PAULO ", "São Paulo"),
        ("mogi-guacu d'oeste", "Mogi-guacu D'oeste"),
        ("\tria  alta", "\tria  Alta"),
        ("   ", ""),
    ]
    check(text.clean_city("x"), "x string", cases)


def test_has_text_accepts_any_non_space_character(check):
    cases = [(None, False), ("", False), ("   ", False), ("\n", True), (" ", True)]
    check(text.has_text("x"), "x string", cases)


def test_fold_normalizes_case_and_strips_precomposed_and_combining_accents(check):
    cases = [("SÃO João", "sao joao"), ("são", "sao"), ("Straße", "strasse")]
    check(text.fold("x"), "x string", cases)


def test_elapsed_truncates_timestamps_to_seconds_and_ignores_dst(check, as_if_large):
    start, end = (col(name).cast("timestamp_ntz") for name in "ab")
    cases = [
        ("2023-01-01 00:00:00.9", "2023-01-01 01:00:00.1", 1.0),
        ("2023-03-12 01:30:00", "2023-03-12 03:00:00", 1.5),
        ("2023-01-02 00:00:00", "2023-01-01 00:00:00", -24.0),
        (None, "2023-01-01 00:00:00", None),
    ]
    check(times.elapsed(start, end, times.HOUR), "a string, b string", cases)


def test_month_index_is_continuous_across_years(check):
    month_diff = times.month_index("b") - times.month_index("a")
    check(
        month_diff,
        "a string, b string",
        [("2022-12", "2023-01", 1), ("2022-01", "2024-01", 24)],
    )


def test_review_score_classification(check):
    rules = (classes.sentiment, classes.nps_class, classes.nps_points)
    cases = [
        (6, ("positive", "promoter", 100)),
        (5, ("positive", "promoter", 100)),
        (4, ("positive", "passive", 0)),
        (3, ("neutral", "detractor", -100)),
        (2, ("negative", "detractor", -100)),
        (None, ("negative", "detractor", -100)),
    ]
    check(struct(*[rule("x") for rule in rules]), "x smallint", cases)


def test_delay_buckets_include_their_upper_bound(check):
    cases = [
        (-7.0, "7+ dias adiantado"),
        (-6.99, "no prazo"),
        (0.0, "no prazo"),
        (0.01, "até 3 dias de atraso"),
        (3.0, "até 3 dias de atraso"),
        (3.01, "4 a 7 dias de atraso"),
        (7.0, "4 a 7 dias de atraso"),
        (7.01, "mais de 7 dias de atraso"),
        (None, "mais de 7 dias de atraso"),
    ]
    check(classes.delay_bucket("x"), "x double", cases)


def test_seller_tiers(check):
    cases = [
        (4.5, 0.9, "Excelente"),
        (4.499999999999999, 0.9, "Excelente"),
        (4.5, 0.89, "Bom"),
        (4.0, 0.75, "Bom"),
        (4.0, 0.74, "Regular"),
        (5.0, None, "Regular"),
        (3.0, 0.0, "Regular"),
        (2.99, 1.0, "Crítico"),
        (None, 1.0, "Crítico"),
    ]
    check(classes.seller_tier("a", "b"), "a double, b double", cases)


def test_delivery_route_omits_null_states(check):
    cases = [("SP", "RJ", "SP → RJ"), (None, "RJ", "RJ"), (None, None, "")]
    check(classes.delivery_route("a", "b"), "a string, b string", cases)


def test_freight_share_is_zero_unless_gmv_is_positive(check):
    cases = [(1.0, 4.0, 0.25), (1.0, 0.0, 0.0), (1.0, -4.0, 0.0), (1.0, None, 0.0)]
    check(measures.freight_share("a", "b"), "a double, b double", cases)


def test_great_circle_distances(check):
    cases = [
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (0.0, 0.0, 1.0, 0.0, pytest.approx(111.195, abs=0.001)),
        (10.0, 20.0, -10.0, -160.0, pytest.approx(20015.087, abs=0.001)),
        (0.0, None, 1.0, 1.0, None),
    ]
    check(geo.great_circle_km(*"abcd"), "a double, b double, c double, d double", cases)
