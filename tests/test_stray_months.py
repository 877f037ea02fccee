"""Tests that out-of-range dates do not force a sort of row groups larger than a small split."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farelake.plans import deliveries, queries
from farelake.plans.bronze import build_bronze
from farelake.schema import INGESTED_AT, MONTH, PICKUP, SOURCE_FILE
from farelake.session import SPARK_CONF
from farelake.sources import partitioned, splits
from farelake.sources.monthly import MonthlyTable
from farelake.sources.raw import InputPaths
from farelake.streaming.queries import stream_bronze_ingest
from tests.records import (
    FEED_COLUMNS,
    LEGACY_COLUMNS,
    TRIP_COLUMNS,
    trip,
    write_records,
)

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_WRITERS = int(SPARK_CONF[MAX_WRITERS_KEY])

# Synthetic bad timestamps spanning more months than a task's concurrent writer limit.
OUT_OF_RANGE_TRIPS = [
    trip(None),
    *(trip(f"{year}-06-01") for year in range(2000, 2020)),
]
RECORDS = [*OUT_OF_RANGE_TRIPS, *[trip(), trip("2024-02-10")] * 150]


@pytest.fixture
def inputs(tmp_path, monkeypatch):
    """Write input tables that each have one row group larger than SMALL_SPLIT_BYTES."""
    monkeypatch.setattr(splits, "SMALL_SPLIT_BYTES", 4096)
    write_records(tmp_path / "raw_trips.parquet", RECORDS)
    write_records(tmp_path / "legacy_trips.parquet", RECORDS, LEGACY_COLUMNS)
    return InputPaths(str(tmp_path))


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the staged row counts per month after each partitioned write."""
    staged_counts = []
    original_write = partitioned.write_parquet

    def write_spy(df, path, *partition_columns):
        original_write(df, path, *partition_columns)
        months = spark.read.schema(df.schema).parquet(path).select(MONTH).collect()
        staged_counts.append(Counter(month for (month,) in months))

    monkeypatch.setattr(partitioned, "write_parquet", write_spy)
    return staged_counts


def assert_only_out_of_range_rows_deferred(writes, n_files=1):
    assert len(writes[0]) < MAX_WRITERS
    assert writes[0]["2024-01"] == writes[0]["2024-02"] == 150 * n_files


def assert_partitioned_by_month(df, records):
    pickups = [record[PICKUP] for record in records]
    expected = Counter((pickup, pickup and f"{pickup:%Y-%m}") for pickup in pickups)
    assert Counter(map(tuple, df.select(PICKUP, MONTH).collect())) == expected


def test_loads_exports_with_schema_drift_without_sorting(spark, inputs, writes):
    bronze_df = queries.bronze_schema_drift(spark, inputs.folder)
    assert_only_out_of_range_rows_deferred(writes, n_files=2)
    assert_partitioned_by_month(bronze_df, RECORDS * 2)
    assert bronze_df.select(INGESTED_AT).distinct().count() == 1
    rows_per_file = dict(bronze_df.groupBy(SOURCE_FILE).count().collect())
    assert rows_per_file == {
        f"file://{path}": len(RECORDS) for path in (inputs.raw, inputs.legacy)
    }


def test_dominant_months_are_selected_per_file(spark, inputs, writes, lake, tmp_path):
    schema = TRIP_COLUMNS.append(pa.field("meter.serial", pa.string()))
    files = {
        "old.parquet": [*OUT_OF_RANGE_TRIPS, *[trip("2005-06-02")] * 300],
        "no clock.parquet": [*OUT_OF_RANGE_TRIPS, *[trip(None)] * 300],
        "tidy.parquet": [trip("2009-06-02"), *[trip()] * 300],
    }
    for name, records in files.items():
        write_records(tmp_path / "raw" / name, records, schema)
    legacy_records = [*RECORDS, trip("2001-01-01", riders=1.5)]
    legacy_path = write_records(
        tmp_path / "older.parquet", legacy_records, LEGACY_COLUMNS
    )
    report = build_bronze(spark, [str(tmp_path / "raw"), legacy_path], lake.bronze)
    assert [writes[0][month] for month in ("2005-06", None, "2009-06")] == [301, 301, 1]
    assert [source.n_rows for source in report.sources] == [943, 322]
    assert report.sources[1].lost_values["passenger_count"] == 1
    assert_partitioned_by_month(
        MonthlyTable(spark, lake.bronze).read(), sum(files.values(), legacy_records)
    )


def test_equal_sized_months_stay_below_session_writer_limit(
    spark, inputs, writes, lake, tmp_path
):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_KEY, 5)
    records = [trip(datetime(2023, month, 1)) for month in range(1, 6)]
    build_bronze(
        session, write_records(tmp_path / "even.parquet", records), lake.bronze
    )
    assert len(writes[0]) == 4
    assert_partitioned_by_month(MonthlyTable(spark, lake.bronze).read(), records)


def test_scan_prunes_partitions_of_table_written_without_sorting(spark, inputs, writes):
    df = queries.scan_partitioned(spark, inputs.folder, ["2003-06", "2024-01"])
    assert_only_out_of_range_rows_deferred(writes)
    assert_partitioned_by_month(df, [trip("2003-06-01"), *[trip()] * 150])
    partition_dirs = {file.split("/")[-2] for file in df.inputFiles()}
    assert partition_dirs == {"pickup_month=2003-06", "pickup_month=2024-01"}


@pytest.mark.parametrize("store", [queries.sink_partitioned, stream_bronze_ingest])
def test_round_trip_preserves_all_rows_without_sorting(spark, inputs, writes, store):
    stored_df = store(spark, inputs.folder)
    raw_df = spark.read.parquet(inputs.raw)
    assert_only_out_of_range_rows_deferred(writes)
    assert_partitioned_by_month(stored_df, RECORDS)
    assert Counter(stored_df.select(raw_df.columns).collect()) == Counter(
        raw_df.collect()
    )


@pytest.mark.parametrize("load", [deliveries.load_deliveries, deliveries.load_reissue])
def test_appends_rows_without_sorting(spark, inputs, writes, lake, tmp_path, load):
    build_bronze(
        spark,
        write_records(tmp_path / "first.parquet", OUT_OF_RANGE_TRIPS[:2]),
        lake.bronze,
    )
    writes.clear()
    records = [{**record, "delivered_at": datetime(2024, 3, 1)} for record in RECORDS]
    feed_path = write_records(tmp_path / "feed.parquet", records, FEED_COLUMNS)
    assert load(spark.read.parquet(feed_path), lake.bronze).n_rows == len(RECORDS)
    assert_only_out_of_range_rows_deferred(writes)
    assert_partitioned_by_month(
        MonthlyTable(spark, lake.bronze).read(), OUT_OF_RANGE_TRIPS[:2] + RECORDS
    )
