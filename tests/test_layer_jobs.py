"""Tests for the bronze, silver and gold jobs: reports, lineage, reruns and crash recovery."""

from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.operators import queries as steps
from farelake.operators.cleaning import CleaningRules
from farelake.operators.metric_tables import GOLD_TABLES
from farelake.plans import audit
from farelake.plans.bronze import build_bronze
from farelake.plans.gold import build_gold
from farelake.plans.lake import run
from farelake.plans.silver import build_quarantine
from farelake.schema import FARE, INGESTED_AT, SOURCE_FILE, SchemaError
from farelake.sources import partitioned
from farelake.sources.monthly import MonthlyTable
from farelake.sources.raw import InputPaths
from farelake.sources.store import IncompleteCommitError
from tests.comparing import Result, get_data_file_mtimes
from tests.faults import SimulatedCrash, crash_on_publish
from tests.records import LEGACY_COLUMNS, NAN, TRIP_COLUMNS, trip, write_records


@pytest.fixture
def raw_path(tmp_path):
    schema = TRIP_COLUMNS.append(pa.field("meter.serial", pa.string()))
    first = [
        trip(**{"meter.serial": "A1"}),
        trip(None),
        trip("2023-06-01"),
        trip(riders=0),
    ]
    write_records(tmp_path / "raw" / "first.parquet", first, schema)
    second = [
        trip("2024-02-05", fare=10),
        trip("2024-02-05", fare=10),
        trip(seconds=30),
    ]
    write_records(tmp_path / "raw" / "second.parquet", second, schema)
    return str(tmp_path / "raw")


def rebuilt(runs):
    return [layer_run.layer for layer_run in runs if layer_run.rebuilt]


def test_run_returns_report_for_each_layer(spark, raw_path, lake):
    bronze, silver, gold = (
        layer_run.report for layer_run in run(spark, raw_path, lake)
    )
    assert (bronze.n_rows, len(bronze.sources[0].schema)) == (7, 20)
    assert bronze.months == ["2023-06", "2024-01", "2024-02", None]
    assert list(silver.funnel.values()) == [5, 4, 1, 20.0, 3]
    assert list(silver.means.values()) == [3.0, 13.33, 15.0, 12.0, 33.33]
    assert silver.months == ["2024-01", "2024-02"]
    assert [(table.name, table.n_rows, table.trips) for table in gold.tables] == [
        (name, 2, 3) for name in GOLD_TABLES
    ]
    assert [row.total_trips for row in gold.tables[2].first_rows] == [2, 1]


def test_lineage_and_unknown_columns_propagate_to_silver(spark, raw_path, lake):
    run(spark, raw_path, lake, layers=["bronze", "silver"])
    bronze_rows = MonthlyTable(spark, lake.bronze).read().collect()
    silver_rows = MonthlyTable(spark, lake.silver).read().collect()
    assert len({row[INGESTED_AT] for row in bronze_rows + silver_rows}) == 1
    assert {(row[SOURCE_FILE], row["meter.serial"]) for row in silver_rows} == {
        (Path(raw_path, "first.parquet").as_uri(), "A1"),
        (Path(raw_path, "second.parquet").as_uri(), None),
    }


def test_bronze_accepts_explicit_ingestion_timestamp(spark, raw_path, lake):
    loaded_at = datetime(2024, 5, 1, 12, tzinfo=UTC)
    build_bronze(spark, raw_path, lake.bronze, loaded_at=loaded_at)
    timestamps_df = (
        MonthlyTable(spark, lake.bronze).read().select(F.unix_seconds(INGESTED_AT))
    )
    assert timestamps_df.distinct().collect() == [(loaded_at.timestamp(),)]


def test_missing_required_column_fails_before_any_write(
    spark, raw_path, lake, tmp_path
):
    schema_without_fare = TRIP_COLUMNS.remove(TRIP_COLUMNS.get_field_index(FARE))
    invalid_path = write_records(
        tmp_path / "faulty.parquet", [trip()], schema_without_fare
    )
    with pytest.raises(SchemaError, match="faulty.parquet lacks .* fare_amount"):
        run(spark, [raw_path, invalid_path], lake)
    assert not (tmp_path / "lake").exists()


def test_bronze_merges_and_validates_schemas_of_all_files_in_directory(
    spark, lake, tmp_path
):
    raw_dir = tmp_path / "raw files"
    schema = TRIP_COLUMNS.append(pa.field("note", pa.string()))
    write_records(raw_dir / "1.parquet", [trip()])
    write_records(raw_dir / "2.parquet", [trip(note="new meter")], schema)
    build_bronze(spark, str(raw_dir), lake.bronze)
    bronze_df = MonthlyTable(spark, lake.bronze).read()
    assert {row.note for row in bronze_df.collect()} == {None, "new meter"}

    mtimes_before = get_data_file_mtimes(lake.bronze)
    schema_without_fare = TRIP_COLUMNS.remove(TRIP_COLUMNS.get_field_index(FARE))
    write_records(raw_dir / "3.parquet", [trip()], schema_without_fare)
    with pytest.raises(SchemaError, match="3.parquet lacks .* fare_amount"):
        build_bronze(spark, str(raw_dir), lake.bronze)
    assert get_data_file_mtimes(lake.bronze) == mtimes_before


def test_lineage_queries_count_rows_per_file_and_per_load(spark, tmp_path):
    row_counts = {
        tmp_path / "raw_trips.parquet" / f"{count}.parquet": count for count in (2, 3)
    }
    for file, count in row_counts.items():
        write_records(file, [trip()] * count)
    actual_counts = dict(steps.source_file(spark, str(tmp_path)).collect())
    assert actual_counts == {file.as_uri(): count for file, count in row_counts.items()}

    started_at = datetime.now()
    ((loaded_at, n_rows),) = steps.ingested_at(spark, str(tmp_path)).collect()
    assert n_rows == 5 and started_at <= loaded_at <= datetime.now()


def test_reports_schema_drift_and_lossy_casts(spark, raw_path, lake, tmp_path):
    records = [trip(riders=riders) for riders in (2.0, 1.5, NAN, None)]
    legacy_path = write_records(tmp_path / "legacy.parquet", records, LEGACY_COLUMNS)
    current, legacy = build_bronze(spark, [raw_path, legacy_path], lake.bronze).sources
    assert (current.differences, current.lost_values) == (["meter_note: missing"], {})
    assert legacy.lost_values == {
        "passenger_count": 2,
        "RatecodeID": 0,
        "payment_type": 0,
    }
    assert {
        "passenger_count: double instead of bigint",
        "Airport_fee: spelled airport_fee",
        "congestion_surcharge: missing",
    } <= set(legacy.differences)


@pytest.mark.parametrize("strays", [[trip(None), trip("2009-01-01")], []])
def test_bronze_compacts_each_small_partition_into_one_file(
    spark, lake, tmp_path, strays
):
    for i in range(4):
        write_records(tmp_path / "raw" / f"{i}.parquet", [trip()] * 2000 + strays)
    with patch.object(
        partitioned, "write_parquet", wraps=partitioned.write_parquet
    ) as write_spy:
        report = build_bronze(spark, str(tmp_path / "raw"), lake.bronze)
    load_df, *compacted_dfs = (call.args[0] for call in write_spy.call_args_list)
    plan = Result.of(load_df).plan
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert not any("/raw/" in file for df in compacted_dfs for file in df.inputFiles())
    bronze = MonthlyTable(spark, lake.bronze)
    assert report.n_rows == 4 * (2000 + len(strays))
    assert bronze.read().groupBy(INGESTED_AT).count().first()["count"] == report.n_rows
    assert [bronze.usage(month).files for month in report.months] == (
        [1, 4, 1] if strays else [4]
    )


def test_gold_tables_are_written_in_declared_column_and_sort_order(
    spark, sample_dir, lake
):
    run(spark, InputPaths(sample_dir).raw, lake)
    for name, table in GOLD_TABLES.items():
        stored = pq.read_table(f"{lake.gold}/{name}")
        sort_keys = [
            (key.lstrip("-"), "descending" if "-" in key else "ascending")
            for key in table.order
        ]
        assert stored.column_names == list(table.columns)
        assert stored.equals(stored.sort_by(sort_keys, null_placement="at_start"))


def test_rerun_is_idempotent(spark, raw_path, lake):
    run(spark, raw_path, lake)
    totals_before = sorted(audit.dataset_totals(spark, lake).collect())
    assert rebuilt(run(spark, raw_path, lake)) == ["bronze", "silver", "gold"]
    assert sorted(audit.dataset_totals(spark, lake).collect()) == totals_before


def test_run_without_valid_trips_writes_readable_empty_layers(spark, raw_path, lake):
    run(spark, raw_path, lake)
    _, silver, gold = run(spark, raw_path, lake, CleaningRules(months=("2024-07",)))
    assert list(silver.report.funnel.values()) == [0, 0, 0, None, 0]
    assert gold.report.n_rows == 0
    assert (
        spark.read.parquet(lake.silver).select("tip_pct", "pickup_month").count() == 0
    )


@pytest.mark.parametrize(
    "fatal_path", ["silver/_pending", "silver/pickup_month=2024-02"]
)
def test_resume_after_silver_crash_skips_bronze(spark, raw_path, lake, fatal_path):
    with crash_on_publish(fatal_path), pytest.raises(SimulatedCrash):
        run(spark, raw_path, lake)
    with pytest.raises((IncompleteCommitError, FileNotFoundError)):
        build_gold(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()

    bronze_mtimes = get_data_file_mtimes(lake.bronze)
    assert "bronze" not in rebuilt(run(spark, raw_path, lake, resume=True))
    assert get_data_file_mtimes(lake.bronze) == bronze_mtimes
    totals_df = audit.dataset_totals(spark, lake).where("dataset != 'bronze'")
    assert [row.total_trips for row in totals_df.collect()] == [3] * 6


def test_resume_rebuilds_only_stale_layers(spark, raw_path, lake):
    strict_rules = CleaningRules(fare_dollars=(0, 15))
    run(spark, raw_path, lake)
    assert rebuilt(run(spark, raw_path, lake, resume=True)) == []
    assert rebuilt(run(spark, raw_path, lake, strict_rules, resume=True)) == [
        "silver",
        "gold",
    ]
    write_records(Path(raw_path, "third.parquet"), [trip()])
    assert len(rebuilt(run(spark, raw_path, lake, strict_rules, resume=True))) == 3


def test_quarantine_is_overwritten_and_records_source_file(spark, raw_path, tmp_path):
    path = str(tmp_path / "quarantine")
    assert [build_quarantine(spark, raw_path, path) for _ in range(2)] == [4, 4]
    rows = MonthlyTable(spark, path).read().collect()
    assert sorted((row.reject_rule, Path(row[SOURCE_FILE]).stem) for row in rows) == [
        ("duration", "second"),
        ("month", "first"),
        ("month", "first"),
        ("passengers", "first"),
    ]
