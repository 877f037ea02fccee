"""Tests for physical plan properties that determine how queries scale on a large cluster."""

import re

import pytest

from farelake.catalog import discover_queries
from farelake.datasets import silver_trips
from farelake.operators import joins
from tests.comparing import Result

QUERIES = discover_queries()
ANALYSES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1]
    in ("reports", "quality", "analytics", "estimates")
]


def test_cleaning_uses_predicate_pushdown_without_shuffle(spark, awkward_dir):
    plan = Result.of(silver_trips(spark, awkward_dir)).plan
    pushed_filters = plan.split("PushedFilters:")[1]
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2024-01-01T00:00)" in pushed_filters
    assert "LessThan(tpep_dropoff_datetime,2025-01-01T00:00)" in pushed_filters
    assert "LessThan(fare_amount,1000.0)" in pushed_filters
    assert "Exchange" not in plan


def test_month_filter_prunes_partitions(spark, awkward_dir):
    plan = Result.of(QUERIES["scan_partitioned"](spark, awkward_dir)).plan
    assert re.search(
        r"PartitionFilters: \[pickup_month#\d+ IN \(2024-01,2024-02\)\]", plan
    )


def test_top_zones_prunes_columns_and_uses_top_k_sort(spark, awkward_dir):
    plan = Result.of(QUERIES["top_zones"](spark, awkward_dir)).plan
    assert plan.split("ReadSchema: ")[1].count(":") == 7
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", ANALYSES)
def test_columns_are_read_once_and_aggregated_before_any_shuffle(result):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", result.plan)

    lines = result.plan.splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if "FileScan" in line and "raw_trips" in line
    ]
    columns = [
        name
        for i in scan_indices
        for name in re.findall(r"(\w+):", lines[i].split("<")[-1])
    ]
    assert len(columns) == len(set(columns))
    for scan_index in scan_indices:
        shuffle_indices = [i for i in range(scan_index) if "- Exchange " in lines[i]]
        if shuffle_indices:
            assert any(
                "Aggregate" in line for line in lines[shuffle_indices[-1] : scan_index]
            )


def test_broadcast_hint_is_applied_only_up_to_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)

    def has_broadcast_hint(n_rows):
        df = joins.broadcast_if_small(spark.range(n_rows))
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(10) and not has_broadcast_hint(11)
