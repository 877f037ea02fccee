"""Exact rounding and sums, checked against Python's `Decimal`."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelake.functions.exact import ExactAggregate, percent, round2, rounds_below
from farelake.functions.text import format_cents
from tests.records import INF, NAN

X = ExactAggregate("x")
amounts = st.decimals(-(10**6), 10**6, places=2) | st.decimals(-1000, 1000, places=7)


def round_to_cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def make_double_df(spark, values):
    return spark.createDataFrame(pa.table({"x": pa.array(values, pa.float64())}))


def test_round2_matches_spark_round_at_and_near_ties(spark):
    rng = random.Random(1)
    ties = [
        (2 * rng.randrange(-(10**power), 10**power) + 1) / 200 for power in range(1, 15)
    ] * 20
    values = ties + [
        tie * (1 + rng.choice((-1, 1)) * 10 ** -rng.uniform(3, 16)) for tie in ties
    ]
    values += [n / 1000 for n in range(-3000, 3000)] + [-0.0, -0.001, 1e-300, 1e308]
    values += [None, NAN, INF, -INF]
    string_columns = (
        rounded.cast("string") for rounded in (round2(F.col("x")), F.round("x", 2))
    )
    for actual, expected in (
        make_double_df(spark, values).select(*string_columns).collect()
    ):
        assert actual == expected


@pytest.mark.parametrize("bound", [100, 99.995, 1.005, 0.01, 0, -2.5, INF])
def test_rounds_below_matches_round_then_compare(spark, bound):
    near_bounds = [
        boundary + n / 1000 for boundary in (100, 1, 0, -2.5) for n in range(-20, 20)
    ]
    values = [float(f"{value:.3f}") for value in near_bounds] + [
        99.99499999999999,
        None,
        NAN,
        INF,
    ]
    x = F.col("x")
    is_match = rounds_below(x, bound).eqNullSafe(F.round(x, 2) < bound)
    assert make_double_df(spark, values).where(~is_match).collect() == []


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_merged_partial_aggregates_give_exact_sum_and_mean(spark, values):
    df = make_double_df(spark, [float(value) for value in values])
    merged_df = df.groupBy(F.hash("x") % 3).agg(X.of_rows).agg(X.merged)
    assert tuple(merged_df.select(X.rounded_total, X.rounded_mean).first()) == (
        round_to_cents(sum(values)),
        round_to_cents(sum(values) / len(values)),
    )


@pytest.mark.parametrize(
    "values, total, mean",
    [
        ([1.0, 1.01], 2.01, 1.01),
        ([-1.0, -1.01], -2.01, -1.01),
        ([0.1, 0.7, 0.03, 0.03], 0.86, 0.22),
        ([0.001] * 5, 0.01, 0.0),
        ([41584158.41, 0.0], 41584158.41, 20792079.21),
        ([2.0, None, NAN, INF, -INF], 2.0, 2.0),
        ([None, NAN], None, None),
        ([1e40, 1e40], 2e40, 1e40),
    ],
)
def test_aggregates_round_ties_away_from_zero_and_ignore_non_finite(
    spark, values, total, mean
):
    df = make_double_df(spark, values)
    assert tuple(df.agg(X.of_rows).select(X.rounded_total, X.rounded_mean).first()) == (
        total,
        mean,
    )
    assert df.agg(X.rounded_mean_of_rows).first()[0] == mean


def test_percent_rounds_half_up_and_returns_null_for_zero_denominator(spark):
    percentages = percent(F.lit(1), F.lit(16), 1), percent(F.lit(201), F.lit(20_000), 2)
    assert tuple(
        spark.range(1).select(*percentages, percent(F.lit(1), F.lit(0))).first()
    ) == (
        6.3,
        1.01,
        None,
    )


@pytest.mark.parametrize(
    "cents, places, text",
    [
        (123450, 0, "$1,234"),
        (123550, 0, "$1,236"),
        (1234.5, 2, "$12.34"),
        (101.5, 2, "$1.02"),
        (123456700, 2, "$1,234,567.00"),
        (-1225, 1, "$-12.2"),
        (None, 1, None),
    ],
)
def test_format_cents_adds_thousands_separators_and_rounds_half_even(
    spark, cents, places, text
):
    assert (
        spark.range(1).select(format_cents(F.lit(cents), places, "$")).first()[0]
        == text
    )
