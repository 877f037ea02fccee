"""Tests for gold tables and reports, using four trips with hand-computed expected values."""

from datetime import date

import pytest

from farelake.operators import measures
from farelake.operators.metric_tables import GOLD_TABLES, add_totals, running_totals
from farelake.reports import dashboard
from tests.comparing import assert_same_rows
from tests.records import trip

TRIPS = [
    trip("2024-01-06 08:00", fare=10, tip=2, riders=1, origin=132, payment=1),
    trip("2024-01-06 08:30", fare=20, tip=None, riders=2, origin=132, payment=2),
    trip("2024-01-06 08:45", fare=30, tip=3, riders=3, origin=7, payment=5),
    trip("2024-02-05 08:00", 1800, miles=9, fare=60, tip=0, origin=50, payment=None),
]


@pytest.fixture
def gold(silver):
    trips = silver(TRIPS)
    return {name: table.from_trips(trips) for name, table in GOLD_TABLES.items()}


def test_overall_means_weight_trips_equally(silver):
    assert silver(TRIPS).agg(*measures.overall_means()).first() == (
        4.5,
        30.0,
        18.75,
        13.5,
        10.0,
    )


def test_trip_with_null_tip_is_counted_but_excluded_from_tip_metrics(gold):
    assert sorted(gold["hourly_metrics"].collect()) == [
        ("2024-01", 8, "Morning", 3, 60.0, 20.0, 3.0, 15.0, 15.0, 2.0),
        ("2024-02", 8, "Morning", 1, 60.0, 60.0, 9.0, 30.0, 0.0, 1.0),
    ]
    assert sorted(gold["daily_metrics"].collect()) == [
        (date(2024, 1, 6), "2024-01", True, 3, 60.0, 20.0, 3.0, 5.0, 15.0),
        (date(2024, 2, 5), "2024-02", False, 1, 60.0, 60.0, 9.0, 0.0, 0.0),
    ]


def test_incremental_aggregation_matches_full_recompute(silver, gold):
    totals = add_totals(
        running_totals(silver(TRIPS[:1])), running_totals(silver(TRIPS[1:]))
    )
    for name, table in GOLD_TABLES.items():
        assert_same_rows(table.from_totals(totals), gold[name])


@pytest.mark.parametrize(
    "panel, selection, rows",
    [
        ("kpis", "All", [(4, 120.0, 40.0, 6.0, 7.5)]),
        ("kpis", "2024-01", [(3, 60.0, 20.0, 3.0, 15.0)]),
        ("kpis", "2024-07", [(0, 0.0, None, None, None)]),
        ("kpis_formatted", "All", [("4", "$120", "$40.00", "6.00 mi", "7.5%")]),
        ("kpis_formatted", "2024-07", [("0", "$0", None, None, None)]),
        (
            "daily_revenue_trend",
            "All",
            [(date(2024, 1, 6), 60.0, True), (date(2024, 2, 5), 60.0, False)],
        ),
        (
            "daily_summary",
            "2024-02",
            [("2024-02-05", "1", "$60", "$60.00", 9.0, 0.0, False)],
        ),
        ("hourly_profile", "All", [(8, "Morning", 2.0)]),
        ("hourly_profile", "2024-01", [(8, "Morning", 3.0)]),
        (
            "trips_by_weekday",
            "All",
            [("Monday", 2, False, 1), ("Saturday", 7, True, 3)],
        ),
        ("revenue_by_payment", "2024-02", [("Unknown", 60.0, 100.0)]),
        ("top_zones", "All", [(50, 60.0), (7, 30.0), (132, 30.0)]),
        ("top_zones", "2024-07", []),
    ],
)
def test_panel_returns_expected_rows_in_order(gold, panel, selection, rows):
    table, compute_panel = dashboard.PANELS[panel]
    assert compute_panel(gold[table.name], selection).collect() == rows


def test_unknown_and_null_payment_codes_map_to_same_label(gold):
    assert sorted(dashboard.revenue_by_payment(gold["payment_metrics"]).collect()) == [
        ("Cash", 20.0, 16.67),
        ("Credit Card", 10.0, 8.33),
        ("Unknown", 90.0, 75.0),
    ]


def test_top_zones_breaks_ties_by_lowest_zone_id(gold):
    assert dashboard.top_zones(gold["zone_metrics"], limit=2).collect() == [
        (50, 60.0),
        (7, 30.0),
    ]
