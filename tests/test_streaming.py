"""Tests for streaming jobs with out-of-order micro-batches, mid-batch crashes and restarts."""

import logging
import os
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from farelake.operators.metric_tables import union_gold_tables
from farelake.plans.gold import load_gold
from farelake.schema import FEED_SCHEMA, INGESTED_AT, SOURCE_FILE, TRIP_SCHEMA
from farelake.sources.monthly import MonthlyTable
from farelake.sources.partitioned import PARTITION_DATE, DailyTable
from farelake.streaming import demand, feed, layers
from farelake.streaming.batches import read_landing_stream
from tests.comparing import assert_matches_sql, get_data_file_mtimes, statement
from tests.faults import crash_on_publish
from tests.records import FEED_COLUMNS, trip, write_records
from tests.tasks import make_single_task_session, count_nonempty_partitions

LINEAGE_COLUMNS = INGESTED_AT, SOURCE_FILE


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def side_output(tmp_path):
    return str(tmp_path / "side")


@pytest.fixture
def replay(spark, awkward_dir, tmp_path):
    """Return a runner that streams an edge-case table as four files and injects two crashes.

    The first crash occurs before a batch commits, the second when it is partially published.
    """
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run(table_name, start_job, last_published="pickup_month", order=range(4)):
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        schema = FEED_SCHEMA if table_name == "feed_trips" else TRIP_SCHEMA
        row_ranges = list(pairwise(len(table) * quarter // 4 for quarter in range(5)))

        def write_landing_file(file_index):
            file = landing_dir / f"{file_index}.parquet"
            pq.write_table(table[slice(*row_ranges[order[file_index]])], file)
            os.utime(file, (1_700_000_000 + file_index,) * 2)

        def process_available_files():
            stream = read_landing_stream(spark, str(landing_dir), schema, max_files=1)
            start_job(
                stream, checkpoint=str(tmp_path / "checkpoint")
            ).awaitTermination()

        write_landing_file(0)
        process_available_files()
        write_landing_file(1)
        write_landing_file(2)
        for crash_path in ("output/_pending", f"output/{last_published}"):
            with crash_on_publish(crash_path), pytest.raises(StreamingQueryException):
                process_available_files()
        write_landing_file(3)
        process_available_files()
        process_available_files()

    return run


@pytest.fixture
def check(awkward_dir):
    return lambda result, name: assert_matches_sql(result, statement(name), awkward_dir)


def test_deduplication_keeps_earliest_delivery_when_read_out_of_order(
    spark, output, tmp_path
):
    published_path = write_records(tmp_path / "published.parquet", [])
    landing_dir = tmp_path / "landing"
    for name, day, fares in (("a", "02-20", (1, 2)), ("b", "01-11", (1,))):
        records = [trip(fare=fare, delivered=f"2024-{day}") for fare in fares]
        write_records(landing_dir / f"{name}.parquet", records, FEED_COLUMNS)
        stream = read_landing_stream(spark, str(landing_dir), FEED_SCHEMA)
        feed.stream_deduplicated_records(
            stream, published_path, output, f"{tmp_path}/progress"
        ).awaitTermination()
    deduped = feed.read_deduplicated_records(spark, output).collect()
    assert sorted((row.fare_amount, row.delivered_at.day) for row in deduped) == [
        (1, 11),
        (2, 20),
    ]


def test_batch_prunes_published_trips_to_matching_date_partitions(
    spark, raw, output, tmp_path
):
    published_path = write_records(
        tmp_path / "published.parquet", [trip(f"2024-01-1{d}") for d in range(5)]
    )
    published_table = DailyTable(spark, str(tmp_path / "filed"))
    feed.ensure_partitioned_by_date(published_path, TRIP_SCHEMA, published_table)
    batch_df = raw([trip("2024-01-12", delivered="2024-01-13")], FEED_COLUMNS)
    new_df = feed.first_deliveries(batch_df, published_table, DailyTable(spark, output))
    partition_dirs = {
        file.split("/")[-2] for file in new_df.inputFiles() if "/filed/" in file
    }
    assert partition_dirs == {f"{PARTITION_DATE}=2024-01-12"} and new_df.isEmpty()


def test_batch_reads_published_trips_in_small_splits(
    spark, output, tmp_path, monkeypatch
):
    session = make_single_task_session(spark, monkeypatch)
    original_fn = feed.first_deliveries
    partition_counts = []
    records = [
        trip(f"2024-01-1{day}", fare=day, delivered="2024-01-20") for day in range(4)
    ]
    published_path = write_records(tmp_path / "published.parquet", records[:3])
    landing_path = write_records(tmp_path / "landing.parquet", records, FEED_COLUMNS)

    def first_deliveries_spy(batch_df, published_table, output_table):
        partition_counts.append(count_nonempty_partitions(published_table.read()))
        return original_fn(batch_df, published_table, output_table)

    monkeypatch.setattr(feed, "first_deliveries", first_deliveries_spy)
    stream = read_landing_stream(session, landing_path, FEED_SCHEMA)
    feed.stream_deduplicated_records(
        stream, published_path, output, f"{tmp_path}/progress"
    ).awaitTermination()
    assert [
        row.fare_amount
        for row in feed.read_deduplicated_records(spark, output).collect()
    ] == [3]
    assert partition_counts == [3]


@pytest.mark.parametrize("track", [demand.track_windows, demand.track_spells])
def test_small_batch_rewrites_only_affected_date_partitions(
    spark, output, tmp_path, track
):
    def ingest_file(name, *days):
        write_records(
            tmp_path / "landing" / name, [trip(f"2024-01-{day} 08:00") for day in days]
        )
        stream = read_landing_stream(spark, str(tmp_path / "landing"))
        track(stream, output, str(tmp_path / "checkpoint")).awaitTermination()
        return set(get_data_file_mtimes(output))

    changed_files = ingest_file("many.parquet", 10, 11, 12, 13) ^ ingest_file(
        "two.parquet", 11, 11
    )
    assert {file.split("/")[0] for file in changed_files} == {
        f"{PARTITION_DATE}=2024-01-11"
    }


def test_many_input_files_produce_one_file_per_out_of_range_or_quarantined_month(
    spark, output, side_output, tmp_path
):
    for file_index in range(6):
        records = [trip()] * 400 + [trip("2009-01-01"), trip(None), trip(fare=0)]
        write_records(tmp_path / "landing" / f"{file_index}.parquet", records)
    stream = read_landing_stream(spark, str(tmp_path / "landing"))
    silver_path = str(tmp_path / "silver")
    layers.stream_to_bronze(stream, output, str(tmp_path / "one")).awaitTermination()
    layers.stream_to_silver(
        stream, silver_path, side_output, str(tmp_path / "two")
    ).awaitTermination()
    bronze = MonthlyTable(spark, output)
    quarantine = MonthlyTable(spark, side_output)
    assert [bronze.usage(month).files for month in ("2009-01", None)] == [1, 1]
    assert [quarantine.usage(month).files for month in quarantine.months()] == [1, 1, 1]
    assert (bronze.read().count(), quarantine.read().count()) == (6 * 403, 6 * 3)


def test_streams_sharing_a_table_track_batches_independently(spark, output, tmp_path):
    for name in ("north", "south", "north"):
        file = write_records(tmp_path / f"{name}.parquet", [trip()])
        checkpoint = str(tmp_path / f"{name}-checkpoint")
        layers.stream_to_bronze(
            read_landing_stream(spark, file), output, checkpoint
        ).awaitTermination()
    assert MonthlyTable(spark, output).read().count() == 2


def test_late_trip_merges_session_windows_across_month_boundary(
    spark, output, tmp_path
):
    def ingest_file(name, *records):
        write_records(tmp_path / "landing" / f"{name}.parquet", records)
        stream = read_landing_stream(spark, str(tmp_path / "landing"))
        demand.track_spells(
            stream, output, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return [
            row.total_trips
            for row in sorted(demand.read_spells(spark, output).collect())
        ]

    assert ingest_file("ends", trip("2024-01-31 23:45"), trip("2024-02-01 00:15")) == [
        1,
        1,
    ]
    assert ingest_file("invalid", trip("2036-02-07")) == [1, 1]
    assert ingest_file("bridge", trip("2024-02-01 00:00")) == [3]
    assert ingest_file("earlier", trip("2024-01-31 23:29:59.999999")) == [1, 3]

    january_files = {name for name in get_data_file_mtimes(output) if "2024-01" in name}
    assert ingest_file("later", trip("2024-02-20")) == [1, 3, 1]
    assert january_files <= get_data_file_mtimes(output).keys()


def test_running_stream_processes_new_files_and_logs_each_batch(
    spark, output, side_output, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "farelake")
    landing_dir = tmp_path / "landing"
    write_records(landing_dir / "first.parquet", [trip(), trip(), trip(fare=0)])
    write_records(landing_dir / "_second.parquet", [trip(None)])
    stream = read_landing_stream(spark, str(landing_dir))
    checkpoint = str(tmp_path / "checkpoint")
    query = layers.stream_to_silver(
        stream, output, side_output, checkpoint, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        (landing_dir / "_second.parquet").rename(landing_dir / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert [message for message in caplog.messages if message.startswith("batch")] == [
        "batch 0: read 3, kept 2, dropped 1",
        "batch 1: read 1, kept 0, dropped 1",
    ]
