"""Tests that partitioned writes do not buffer a task's rows, even with Spark's default config."""

import time

import pytest
from pyspark.sql import DataFrameWriter

from farelake.catalog import discover_queries
from farelake.sources.monthly import MonthlyTable
from farelake.sources.store import write_parquet
from tests.records import trip, write_records
from tests.tasks import make_single_task_session

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def default_session(spark):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_KEY, 0)
    return session


def assert_writes_without_sorting(query, spark, data_dir, monkeypatch):
    session = default_session(spark)
    original_write = DataFrameWriter.parquet
    writer_limits = []

    def write_spy(writer, path, **options):
        if options.get("partitionBy"):
            writer_limits.append(int(writer._spark.conf.get(MAX_WRITERS_KEY)))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    query(session, data_dir)
    assert min(writer_limits) > 0 and session.conf.get(MAX_WRITERS_KEY) == "0"


def test_writes_files_while_task_is_still_reading(spark, tmp_path):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("*.parquet"))) < 2:
            if time.monotonic() > deadline:
                raise RuntimeError("the rows are being held back")
            time.sleep(0.05)

    session = default_session(spark)
    df = session.range(50_000, numPartitions=1).selectExpr("id", "id % 2 AS side")
    write_parquet(
        df.mapInArrow(yield_then_wait_for_files, df.schema), str(tmp_path), "side"
    )
    assert spark.read.parquet(str(tmp_path)).count() == 50_000


@pytest.mark.parametrize("limit", ["0", "5"])
def test_failed_write_preserves_session_writer_limit(spark, tmp_path, limit):
    session = spark.newSession()
    session.conf.set(MAX_WRITERS_KEY, limit)
    with pytest.raises(Exception, match="absent"):
        write_parquet(session.range(1), str(tmp_path), "absent")
    assert session.conf.get(MAX_WRITERS_KEY) == limit


@pytest.mark.parametrize(
    "name",
    [
        "bronze_layer",
        "bronze_schema_drift",
        "stream_bronze_ingest",
        "quarantine_repair",
        "stream_silver_clean",
        "scan_partitioned",
        "sink_partitioned",
    ],
)
def test_job_writes_without_sorting_in_default_session(
    spark, awkward_dir, monkeypatch, name
):
    assert_writes_without_sorting(
        discover_queries()[name], spark, awkward_dir, monkeypatch
    )


@pytest.mark.parametrize("size", ["1g", "99"])
def test_failed_write_preserves_session_split_size(spark, tmp_path, size):
    session = spark.newSession()
    session.conf.set(MAX_PARTITION_BYTES_KEY, size)
    with pytest.raises(Exception, match="absent"):
        write_parquet(session.range(1), str(tmp_path), "absent")
    assert session.conf.get(MAX_PARTITION_BYTES_KEY) == size


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("bronze_layer", 66),
        ("bronze_schema_drift", 67),
        ("stream_bronze_ingest", 66),
        ("quarantine_repair", 3),
        ("stream_silver_clean", 3),
        ("scan_partitioned", 6),
        ("sink_partitioned", 66),
    ],
)
def test_input_spanning_many_months_uses_small_splits(
    spark, tmp_path, monkeypatch, name, n_rows
):
    # Synthetic bad timestamps spanning more months than a task's concurrent writer limit.
    records = [
        *(trip(f"{year}-06-01") for year in range(2000, 2020)),
        trip(),
        trip(riders=None),
    ]
    for file_index in range(3):
        write_records(tmp_path / "raw_trips.parquet" / f"{file_index}.parquet", records)
    write_records(tmp_path / "legacy_trips.parquet", [trip("2024-02-10")])
    session = make_single_task_session(spark, monkeypatch)
    original_write = DataFrameWriter.parquet
    file_counts = []

    def write_spy(writer, path, **options):
        original_write(writer, path, **options)
        file_counts.append(MonthlyTable(spark, path).usage("2024-01").files)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert discover_queries()[name](session, str(tmp_path)).count() == n_rows
    assert max(file_counts) == 3 and session.conf.get(
        MAX_PARTITION_BYTES_KEY
    ) == spark.conf.get(MAX_PARTITION_BYTES_KEY)
