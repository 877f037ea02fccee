"""Tests for scans with small input splits, which limit the number of rows per task."""

import pytest

from farelake.quality import duplicates
from farelake.quality.queries import dedup_trips
from farelake.sources import splits
from farelake.streaming.batches import for_each_batch, read_landing_stream
from tests.records import trip, write_records
from tests.tasks import make_single_task_session, count_nonempty_partitions


def test_deduplication_uses_small_splits_in_caller_session(
    spark, tmp_path, monkeypatch
):
    session = make_single_task_session(spark, monkeypatch)
    original_dedup = duplicates.collapse_repeats
    partition_counts = []
    for fare in range(3):
        write_records(
            tmp_path / "raw_trips.parquet" / f"{fare}.parquet",
            [trip(), trip(fare=fare)],
        )

    def dedup_spy(df):
        partition_counts.append(count_nonempty_partitions(df))
        return original_dedup(df)

    monkeypatch.setattr(duplicates, "collapse_repeats", dedup_spy)
    deduped_df = dedup_trips(session, str(tmp_path))
    assert dict(deduped_df.select("fare_amount", "copies").collect()) == {
        0: 1,
        1: 1,
        2: 1,
        20: 3,
    }
    assert partition_counts == [3] and deduped_df.sparkSession is session
    assert (
        count_nonempty_partitions(session.read.parquet(f"{tmp_path}/raw_trips.parquet"))
        == 1
    )


@pytest.mark.parametrize("own, used", [("1MB", 2**20), ("99", 99), ("1g", 32 * 2**20)])
def test_reader_session_inherits_caller_config_and_caps_split_size(spark, own, used):
    session = spark.newSession()
    split_key = "spark.sql.files.maxPartitionBytes"
    settings = {"spark.sql.session.timeZone": "Asia/Tokyo", "fs.example.retries": "7"}
    for key, value in {**settings, split_key: own}.items():
        session.conf.set(key, value)
    reader_session = splits.with_small_splits(session)
    assert {key: reader_session.conf.get(key) for key in settings} == settings
    assert (reader_session.conf.get(split_key), session.conf.get(split_key)) == (
        str(used),
        own,
    )


def test_stream_uses_small_splits_in_caller_session(spark, tmp_path, monkeypatch):
    session = make_single_task_session(spark, monkeypatch)
    observed_batches = []
    for i in range(3):
        write_records(tmp_path / "landing" / f"{i}.parquet", [trip()])

    def record_batch(batch):
        observed_batches.append(
            (
                count_nonempty_partitions(batch.rows),
                [query.id for query in session.streams.active],
            )
        )

    stream = read_landing_stream(session, str(tmp_path / "landing"))
    query = for_each_batch(stream, record_batch, str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert observed_batches == [(3, [query.id])]
    assert not session.catalog.listTables("global_temp")
