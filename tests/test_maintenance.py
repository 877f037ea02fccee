"""Tests that in-place maintenance jobs preserve unaffected data and are safe to retry."""

import shutil
from datetime import date

import pytest
from pyspark.sql import functions as F

from farelake.datasets import silver_trips
from farelake.operators import joins
from farelake.operators.cleaning import CleaningRules
from farelake.operators.enrichment import with_lineage
from farelake.operators.metric_tables import GOLD_TABLES, union_gold_tables
from farelake.plans import audit, gate, gold, reprocess
from farelake.plans.corrections import apply_corrections
from farelake.plans.deliveries import LoadReport, load_deliveries, count_rows_per_load
from farelake.plans.lake import Lake, run
from farelake.plans.repair import RepairReport, repair_quarantine
from farelake.plans.silver import build_quarantine, build_silver
from farelake.schema import FARE
from farelake.sources.monthly import MonthlyTable
from tests.comparing import assert_same_rows, get_data_file_mtimes
from tests.faults import SimulatedCrash, crash_on_publish
from tests.records import FEED_COLUMNS, trip, write_records

PUBLISHED = [
    trip("2024-01-10", fare=1),
    trip("2024-02-11 23:59:59", fare=2),
    trip("2024-02-12", fare=3),
    trip("2024-02-13", fare=4, vendor=None),
    trip("2024-02-13", fare=4, vendor=None),
    trip("2024-03-01", fare=5),
]


@pytest.fixture(scope="module")
def published_lake(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("published")
    run(
        spark,
        write_records(root / "trips.parquet", PUBLISHED),
        Lake.under(f"{root}/lake"),
    )
    return root / "lake"


@pytest.fixture
def lake(published_lake, tmp_path):
    """Return a per-test copy of the bronze, silver and gold layers built from `PUBLISHED`."""
    return Lake.under(str(shutil.copytree(published_lake, tmp_path / "lake")))


def read_fares(spark, path):
    return sorted(
        fare for (fare,) in MonthlyTable(spark, path).read().select(FARE).collect()
    )


def get_partition_file_mtimes(path, *months):
    return {
        name: mtime
        for name, mtime in get_data_file_mtimes(path).items()
        if any(m in name for m in months)
    }


def find_stale_months(spark, lake):
    return {
        row.pickup_month
        for row in audit.reconcile(spark, lake).collect()
        if not row.in_sync
    }


def test_rebuild_months_preserves_other_months_and_gold_until_refresh(spark, lake, raw):
    mtimes_before = get_partition_file_mtimes(
        lake.silver, "2024-01"
    ), get_data_file_mtimes(lake.gold)
    late_df = raw([trip("2024-01-20", fare=6), trip("2024-02-20", fare=7)])
    MonthlyTable(spark, lake.bronze).append(with_lineage(late_df))
    for _ in range(2):
        reprocess.rebuild_months(spark, lake, ["2024-02"])
        assert read_fares(spark, lake.silver) == [1, 2, 3, 4, 4, 7]
    assert (
        get_partition_file_mtimes(lake.silver, "2024-01"),
        get_data_file_mtimes(lake.gold),
    ) == mtimes_before

    assert find_stale_months(spark, lake) == {"2024-02"}
    gold.refresh_months(spark, lake.silver, lake.gold, ["2024-02"])
    assert find_stale_months(spark, lake) == set()


def test_rebuild_months_drops_partition_without_valid_trips(spark, lake, raw):
    invalid_df = with_lineage(raw([trip("2024-01-10", fare=-1)]))
    MonthlyTable(spark, lake.bronze).replace_months(invalid_df, ["2024-01"])
    reprocess.rebuild_months(spark, lake, ["2024-01"])
    assert MonthlyTable(spark, lake.silver).months() == ["2024-02"]
    audit_df = (
        audit.reconcile(spark, lake)
        .where("pickup_month = '2024-01'")
        .drop("pickup_month")
    )
    assert {tuple(row) for row in audit_df.collect()} >= {
        ("daily_metrics", 1, 0, 1.0, 0.0, False),
        ("weekday_metrics", 1, 0, None, 0.0, False),
    }


def test_rebuild_months_rejects_month_outside_cleaning_rules(spark, lake):
    with pytest.raises(ValueError, match="2024-03"):
        reprocess.rebuild_months(spark, lake, ["2024-03"])


@pytest.mark.parametrize(
    "fatal_path", ["bronze/pickup_month", "silver/_pending", "silver/pickup"]
)
def test_replace_dates_preserves_other_dates_on_retry_after_crash(
    spark, lake, raw, fatal_path
):
    january_mtimes = get_partition_file_mtimes(
        lake.bronze, "2024-01"
    ), get_partition_file_mtimes(lake.silver, "2024-01")
    replacement_df = raw(
        [trip("2024-02-12", fare=8), trip("2024-02-14", fare=9), trip(None, fare=9)]
    )
    dates = [date(2024, 2, 12), date(2024, 2, 13)]
    with crash_on_publish(fatal_path), pytest.raises(SimulatedCrash):
        reprocess.replace_dates(replacement_df, lake, dates)
    reprocess.replace_dates(replacement_df, lake, dates)
    assert (read_fares(spark, lake.bronze), read_fares(spark, lake.silver)) == (
        [1, 2, 5, 8],
        [1, 2, 8],
    )
    assert (
        get_partition_file_mtimes(lake.bronze, "2024-01"),
        get_partition_file_mtimes(lake.silver, "2024-01"),
    ) == january_mtimes


def test_ingest_month_is_idempotent(spark, lake, raw):
    mtimes_before = [
        get_partition_file_mtimes(path, "2024-01", "2024-02")
        for path in (lake.bronze, lake.silver)
    ]
    source_df = raw(
        [trip("2024-03-05", fare=6), trip("2024-03-05", fare=6), trip(fare=9)]
    )
    for _ in range(2):
        reprocess.ingest_month(source_df, lake, "2024-03")
    assert read_fares(spark, lake.silver) == [1, 2, 3, 4, 4, 5, 6, 6]
    assert [
        get_partition_file_mtimes(path, "2024-01", "2024-02")
        for path in (lake.bronze, lake.silver)
    ] == mtimes_before
    assert find_stale_months(spark, lake) == set()


def test_new_file_with_reused_name_is_appended_unless_overwrite_is_set(
    spark, lake, tmp_path
):
    def ingest_record(record, **options):
        source_df = spark.read.parquet(
            write_records(tmp_path / "month.parquet", [record])
        )
        reprocess.ingest_month(source_df, lake, "2025-01", **options)
        return read_fares(spark, lake.silver)[5:]

    assert ingest_record(trip("2025-01-05", fare=6)) == [6]
    assert ingest_record(trip("2025-01-25", fare=7)) == [6, 7]
    assert ingest_record(trip("2025-01-25", fare=8), overwrite=True) == [8]


def test_ingest_month_does_not_duplicate_rows_from_files_already_in_bronze(
    spark, lake, published_lake
):
    source_df = spark.read.parquet(str(published_lake.parent / "trips.parquet"))
    reprocess.ingest_month(source_df, lake, "2024-03")
    assert read_fares(spark, lake.silver) == [1, 2, 3, 4, 4, 5]


def test_small_updates_do_not_rewrite_other_files_in_partition(spark, lake, raw):
    mtimes_before = [
        get_data_file_mtimes(path).items() for path in (lake.bronze, lake.silver)
    ]
    for fare in (6, 7):
        reprocess.replace_dates(
            raw([trip("2024-02-20", fare=fare)]), lake, [date(2024, 2, 20)]
        )
    apply_corrections(raw([trip("2024-02-20", fare=8)]), lake.silver)
    assert read_fares(spark, lake.silver) == [1, 2, 3, 4, 4, 8]
    assert mtimes_before[0] < get_data_file_mtimes(lake.bronze).items()
    assert mtimes_before[1] < get_data_file_mtimes(lake.silver).items()


def test_gold_refresh_retains_merged_trips_until_loaded_into_silver(spark, lake, raw):
    batch_df = raw([trip(fare=9)])
    months = ["2024-01"]
    gold.merge_batch(batch_df, "night 1", lake.gold)
    assert gold.refresh_months(spark, lake.silver, lake.gold, months).trips == 6
    apply_corrections(batch_df, lake.silver)
    assert (
        gold.refresh_months(
            spark, lake.silver, lake.gold, months, drop_merged=True
        ).trips
        == 6
    )
    assert not gold.merge_batch(batch_df, "night 1", lake.gold)


def test_quality_gate_publishes_or_withholds_each_delivery_exactly_once(
    spark, raw, tmp_path
):
    at_threshold = [trip(fare=fare, delivered="2024-02-01") for fare in (1, 2, 3, 0)]
    above_threshold = [trip(fare=fare, delivered="2024-02-02") for fare in (4, 5, 0)]
    path = str(tmp_path / "gated")
    with crash_on_publish("pickup_month"), pytest.raises(SimulatedCrash):
        gate.gate_deliveries(raw(at_threshold, FEED_COLUMNS), path, 25)
    feed_df = raw(above_threshold + at_threshold, FEED_COLUMNS)
    assert [gate.gate_deliveries(feed_df, path, 25) for _ in range(2)] == [1, 0]
    assert read_fares(spark, path) == [1, 2, 3]
    assert_same_rows(
        spark.read.parquet(f"{path}/{gate.WITHHELD}").select(FARE, "reason"),
        [(0.0, "fare"), (0.0, "fare"), (4.0, "held delivery"), (5.0, "held delivery")],
    )


def test_repair_moves_rows_exactly_once_after_crash_between_commits(
    spark, lake, tmp_path
):
    rejects = [
        trip(fare=6, riders=None),
        trip(fare=7, miles=0),
        trip(fare=8, miles=0, origin=9),
    ]
    quarantine_path = str(tmp_path / "quarantine")
    build_quarantine(
        spark, write_records(tmp_path / "rejects.parquet", rejects), quarantine_path
    )
    with crash_on_publish("quarantine/_pending"), pytest.raises(SimulatedCrash):
        repair_quarantine(spark, lake.silver, quarantine_path)
    assert repair_quarantine(spark, lake.silver, quarantine_path) == RepairReport(
        0, 0.0, 1
    )
    assert (read_fares(spark, lake.silver), read_fares(spark, quarantine_path)) == (
        [1, 2, 3, 4, 4, 6, 7],
        [8],
    )


def test_updates_use_stored_silver_cleaning_rules_and_months(spark, lake, raw):
    build_silver(spark, lake.bronze, lake.silver, CleaningRules(fare_dollars=(3, 10)))
    source_df = raw([trip("2024-03-05", fare=6), trip("2024-03-06", fare=60)])
    reprocess.ingest_month(source_df, lake, "2024-03")
    reprocess.rebuild_months(spark, lake, ["2024-02", "2024-03"])
    reprocess.replace_dates(raw([trip("2024-03-01", fare=7)]), lake, [date(2024, 3, 1)])
    apply_corrections(
        raw([trip("2024-03-05", fare=8), trip("2024-03-07", fare=80)]), lake.silver
    )
    assert read_fares(spark, lake.silver) == [4, 4, 7, 8]


@pytest.mark.parametrize("fatal_path", ["_pending", "_state", "pickup_month=2024-02"])
def test_deliveries_are_loaded_exactly_once(spark, lake, raw, fatal_path):
    mtimes_before = get_data_file_mtimes(lake.bronze)
    # This delivery timestamp falls in a DST gap in the session time zone.
    delivery = [
        trip(delivered="2024-03-10 02:30"),
        trip("2024-02-02", delivered="2024-03-10 02:30"),
    ]
    late_delivery = [trip(None, delivered="2024-02-01")] * 2
    with crash_on_publish(fatal_path), pytest.raises(SimulatedCrash):
        load_deliveries(raw(delivery, FEED_COLUMNS), lake.bronze)
    load_deliveries(raw(delivery, FEED_COLUMNS), lake.bronze)

    feed_df = raw(delivery + late_delivery, FEED_COLUMNS)
    assert load_deliveries(feed_df, lake.bronze) == LoadReport(2, 1, 2)
    assert load_deliveries(feed_df, lake.bronze) == LoadReport(None, 0, 0)
    assert_same_rows(
        count_rows_per_load(spark, lake.bronze).where("load_run > 0"),
        [(1, "2024-01", 1), (1, "2024-02", 1), (2, None, 2)],
    )
    assert mtimes_before.items() <= get_data_file_mtimes(lake.bronze).items()


def test_load_run_increments_from_explicit_value(lake, raw):
    first_df, second_df = (
        raw([trip(delivered=f"2024-02-0{day}")], FEED_COLUMNS) for day in (1, 2)
    )
    assert load_deliveries(first_df, lake.bronze, load_run=41).load_run == 41
    assert load_deliveries(second_df, lake.bronze).load_run == 42


def test_load_deliveries_rejects_null_delivery_timestamp(lake, raw):
    with pytest.raises(ValueError, match="delivered_at"):
        load_deliveries(raw([trip()], FEED_COLUMNS), lake.bronze)


@pytest.mark.parametrize("fatal_path", ["_pending", "payment_metrics"])
def test_merge_batch_is_idempotent(spark, lake, raw, silver, fatal_path):
    batch = [
        trip("2024-02-13", fare=4.01, tip=None),
        trip(origin=9, payment=None),
        trip(fare=0),
    ]
    with crash_on_publish(fatal_path), pytest.raises(SimulatedCrash):
        gold.merge_batch(raw(batch), "night 1", lake.gold)
    gold.merge_batch(raw(batch), "night 1", lake.gold)
    assert not gold.merge_batch(raw(batch), "night 1", lake.gold)

    all_trips = silver(PUBLISHED + batch)
    expected_tables = {
        name: table.from_trips(all_trips) for name, table in GOLD_TABLES.items()
    }
    assert_same_rows(
        union_gold_tables(gold.load_gold(spark, lake.gold)),
        union_gold_tables(expected_tables),
    )


@pytest.mark.parametrize("row_limit", [joins.MAX_BROADCAST_ROWS, 0])
def test_corrections_upsert_and_delete_rows(spark, lake, raw, monkeypatch, row_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", row_limit)
    january_mtimes = get_partition_file_mtimes(lake.silver, "2024-01")
    corrections = raw(
        [
            trip("2024-02-13", fare=6, vendor=None),
            trip("2024-02-12", fare=-3),
            trip("2024-02-20", fare=7),
            trip("2024-01-11", fare=-1),
            trip(None),
        ]
    )
    report = apply_corrections(corrections, lake.silver)
    assert (report.months, report.removed, report.inserted) == (["2024-02"], 3, 2)

    with crash_on_publish("pickup_month"), pytest.raises(SimulatedCrash):
        apply_corrections(corrections, lake.silver)
    apply_corrections(corrections, lake.silver)
    assert read_fares(spark, lake.silver) == [1, 2, 6, 7]
    assert get_partition_file_mtimes(lake.silver, "2024-01") == january_mtimes


@pytest.fixture
def fragmented(spark, sample_dir, lake):
    table = MonthlyTable(spark, lake.silver)
    table.replace(silver_trips(spark, sample_dir).repartition(20))
    return table


def checksum(table):
    return table.read().agg(F.count("*"), F.sum(F.hash("*"))).first()
