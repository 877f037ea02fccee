"""Cleaning rule boundaries and derived columns, checked against hard-coded expected values."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farelake.functions import clock, labels
from farelake.operators import cleaning
from farelake.operators.cleaning import CleaningRules
from farelake.operators.enrichment import enrich, with_lineage
from farelake.period import Period, merge_periods
from farelake.schema import DURATION, MONTH, PICKUP, SPEED, TIP_PCT, VENDOR
from tests.records import NAN, trip

VALID_CASES = [
    (trip(), (15.0, 12.0, 20.0)),
    (trip("2024-01-01 00:00"), (15.0, 12.0, 20.0)),
    (trip("2024-02-29 23:59:59.999999"), (15.0, 12.0, 20.0)),
    (trip(miles=0.01), (15.0, 0.04, 20.0)),
    (trip(miles=199.99, seconds=10_800), (180.0, 66.66, 20.0)),
    (trip(fare=999.99), (15.0, 12.0, 0.4)),
    (trip(riders=6), (15.0, 12.0, 20.0)),
    (trip(seconds=61, miles=0.5), (1.02, 29.24, 20.0)),
    (trip("2024-01-10 08:00:00.9", seconds=60.2, miles=0.5), (1.02, 29.24, 20.0)),
    (trip(seconds=17_999), (299.98, 0.6, 20.0)),
    (trip(seconds=3600, miles=100), (60.0, 99.99, 20.0)),
    (trip(tip=None), (15.0, 12.0, None)),
    (trip(tip=-1), (15.0, 12.0, -5.0)),
    (trip(fare=0.01, tip=5), (15.0, 12.0, 49504.95)),
    (trip(payment=None), (15.0, 12.0, 20.0)),
]
REJECTED_BY_RULE = {
    "month": [trip("2023-12-31 23:59:59"), trip("2024-03-01 00:00"), trip(None)],
    "required": [
        trip(seconds=None),
        trip(origin=None),
        trip(destination=None),
        trip(miles=None),
        trip(fare=NAN),
    ],
    "distance": [trip(miles=0), trip(miles=200, seconds=10_800)],
    "fare": [trip(fare=0), trip(fare=-0.0001), trip(fare=1000)],
    "passengers": [trip(riders=0), trip(riders=7), trip(riders=None)],
    "year": [trip(seconds=31_622_400)],
    "duration": [trip(seconds=n, miles=0.5) for n in (-300, 0, 60, 18_000)],
    "speed": [trip(seconds=3600, miles=100.01)],
}
CASES = VALID_CASES + [
    (record, rule) for rule, records in REJECTED_BY_RULE.items() for record in records
]


@pytest.fixture
def cases(raw):
    """Return a DataFrame of all cases, with each case's index in the vendor column."""
    return raw({**record, VENDOR: index} for index, (record, _) in enumerate(CASES))


def test_each_record_is_valid_or_rejected_by_first_failed_rule(cases):
    valid = (
        cleaning.clean(cases)
        .select(VENDOR, F.struct(DURATION, SPEED, TIP_PCT))
        .collect()
    )
    rejected = cleaning.rejects(cases).select(VENDOR, "reject_rule").collect()
    assert [actual for _, actual in sorted(valid + rejected)] == [
        expected for _, expected in CASES
    ]


def test_funnel_dropped_count_excludes_month_duration_and_speed_rules(cases):
    assert tuple(cleaning.funnel(cases).first()) == (37, 34, 20, 14, 41.2, 15)


def test_enriching_invalid_records_does_not_fail(cases):
    assert len(enrich(cases).collect()) == len(CASES)


def test_bounds_and_months_are_configurable(raw):
    rules = CleaningRules(
        months=["2024-03", "2023-12"], years=[2023, 2024], fare_dollars=[5, 10]
    )
    records = [
        trip("2023-12-31 23:55", fare=6),
        trip("2024-01-10 08:00", fare=6),
        trip("2024-03-02 08:00", fare=6),
        trip("2024-03-02 08:00", fare=10),
    ]
    valid = cleaning.clean(raw(records), rules).select(MONTH).collect()
    assert sorted(month for (month,) in valid) == ["2023-12", "2024-03"]


@pytest.mark.parametrize(
    "months", [(), ("2024-1",), ("2024-13",), ("../2024-01",), ("2025-01",)]
)
def test_rules_reject_empty_malformed_or_out_of_range_months(months):
    with pytest.raises(ValueError):
        CleaningRules(months=months)


def test_dst_transition_does_not_affect_derived_columns(raw):
    trips_df = raw([trip("2024-03-10 01:50", seconds=4800), trip("2024-03-10 02:30")])
    hour_start = clock.hour_start(clock.to_epoch_hour(PICKUP))
    assert enrich(trips_df).select(DURATION, "pickup_hour", hour_start).collect() == [
        (80.0, 1, datetime(2024, 3, 10, 1)),
        (15.0, 2, datetime(2024, 3, 10, 2)),
    ]


def test_pickup_month_handles_extreme_dates_and_nulls(raw):
    trips_df = raw(
        [trip("0001-01-01"), trip("1582-10-10"), trip("9999-12-31 23:00"), trip(None)]
    )
    months = [month for (month,) in with_lineage(trips_df).select(MONTH).collect()]
    assert months == ["0001-01", "1582-10", "9999-12", None]


def collect_labels(spark, label_fn, values):
    df = spark.range(1).select(F.explode(F.lit(values)).alias("value"))
    return [label for (label,) in df.select(label_fn(F.col("value"))).collect()]


def test_time_of_day_labels(spark):
    label_counts = {
        "Late Night": 7,
        "Morning": 6,
        "Afternoon": 5,
        "Evening": 4,
        "Night": 3,
    }
    expected = [label for label, count in label_counts.items() for _ in range(count)]
    assert collect_labels(spark, labels.time_of_day, [None, *range(24)]) == expected


def test_day_of_week_number_name_and_weekend_flag(raw):
    week_df = enrich(raw(trip(f"2024-01-{day:02}") for day in range(7, 14)))
    day_name = labels.day_name(F.col("pickup_dayofweek"))
    assert week_df.select("pickup_dayofweek", day_name, "is_weekend").collect() == [
        (dow, f"{date(2024, 1, 6 + dow):%A}", dow in (1, 7)) for dow in range(1, 8)
    ]


def test_payment_labels(spark):
    expected = [
        "Unknown",
        "Credit Card",
        "Cash",
        "No Charge",
        "Dispute",
        "Unknown",
        "Unknown",
    ]
    assert collect_labels(spark, labels.payment_label, [*range(6), None]) == expected


def test_adjacent_periods_are_merged():
    months = map(Period.of_month, ["2024-04", "2024-02", "2024-01", "2024-02"])
    jan_feb, april = merge_periods(months)
    assert (jan_feb.first, jan_feb.days, april.days) == (date(2024, 1, 1), 60, 30)
    assert jan_feb.weekday_counts() == {1: 8, 2: 9, 3: 9, 4: 9, 5: 9, 6: 8, 7: 8}
