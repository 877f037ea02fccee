"""Tests for table storage layout and atomic commits."""

from itertools import count
from pathlib import Path
from threading import Timer
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.operators.enrichment import with_lineage
from farelake.schema import FARE, MONTH, PASSENGERS
from farelake.sources import scratch
from farelake.sources.monthly import MonthlyTable
from farelake.sources.named import NamedTables, TableUnavailableError
from farelake.sources.store import (
    ConcurrentCommitError,
    IncompleteCommitError,
    write_parquet,
)
from tests.comparing import get_data_file_mtimes
from tests.faults import (
    SimulatedCrash,
    crash_on_rename,
    crash_on_publish,
    inject_task_failures,
)
from tests.records import LEGACY_COLUMNS, trip

JANUARY = "2024-01-10"
FEBRUARY = "2024-02-10"
MARCH = "2024-03-10"


@pytest.fixture
def rows(raw):
    """Return a factory that builds a bronze DataFrame from (pickup, fare) pairs."""
    return lambda *trips: with_lineage(
        raw(trip(pickup, fare=fare) for pickup, fare in trips)
    )


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path / "a table"))


def read_verified_fares(table):
    """Return the table's sorted fares, asserting that a direct Parquet read matches."""
    table_fares, parquet_fares = (
        sorted(fare for (fare,) in df.select(FARE).collect())
        for df in (table.read(), table.spark.read.parquet(table.path))
    )
    assert table_fares == parquet_fares
    return table_fares


def test_writes_month_partitions_as_snappy_parquet(table, rows, tmp_path):
    table.replace(rows((JANUARY, 1), ("2009-05-05", 2), (None, 3)))
    assert table.months() == ["2009-05", "2024-01", None]
    assert table.read([None]).select(MONTH, FARE).collect() == [(None, 3)]
    for name in get_data_file_mtimes(table.path):
        metadata = pq.read_metadata(tmp_path / "a table" / name)
        assert metadata.row_group(0).column(0).compression == "SNAPPY"


def test_replace_drops_other_partitions_and_archives_old_files(table, rows, tmp_path):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)))
    old_files = {Path(name).name for name in get_data_file_mtimes(table.path)}
    table.replace(rows((JANUARY, 3)))
    assert (table.months(), read_verified_fares(table)) == (["2024-01"], [3])
    assert old_files == {
        file.name for file in tmp_path.glob("*/_replaced/*/*/*.parquet")
    }


def test_replace_preserves_unrelated_files(table, rows, tmp_path):
    table.replace(rows((JANUARY, 1)))
    (tmp_path / "a table" / "_owner.txt").write_text("fleet team")
    table.replace(rows((JANUARY, 2)))
    assert (tmp_path / "a table" / "_owner.txt").exists()


def test_table_stays_readable_after_empty_writes(table, rows):
    table.replace(rows())
    assert read_verified_fares(table) == []
    table.append(rows())
    table.append(rows((JANUARY, 1)))
    table.append(rows())
    assert read_verified_fares(table) == [1]
    table.replace_months(rows(), ["2024-01"])
    assert (table.months(), read_verified_fares(table)) == ([], [])


def test_append_casts_to_stored_types_and_allows_new_columns(table, rows, raw):
    table.replace(rows((JANUARY, 1)))
    table.append(
        with_lineage(raw([trip(fare=2, riders=2.0, meter_note="x")], LEGACY_COLUMNS))
    )
    stored_df = table.read().select(FARE, PASSENGERS, "meter_note")
    assert dict(stored_df.dtypes)[PASSENGERS] == "bigint"
    assert sorted(stored_df.collect()) == [(1, 1, None), (2, 2, "x")]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((JANUARY, 1)))
    before = get_data_file_mtimes(table.path)
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(rows((JANUARY, 2)).where(F.raise_error("disk on fire").isNull()))
    assert (get_data_file_mtimes(table.path), (table.root / "_staging").names()) == (
        before,
        [],
    )


def test_concurrent_commit_aborts_stale_change(table, rows):
    with pytest.raises(ConcurrentCommitError), table.change() as stale_change:
        table.stage(stale_change, rows((JANUARY, 1)), ["2024-01"])
        table.append(rows((JANUARY, 2)))
    assert read_verified_fares(table) == [2]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(table, rows):
    flaky_df = inject_task_failures(rows((JANUARY, 1), (JANUARY, 1), (FEBRUARY, 2)))
    table.append(flaky_df)
    assert read_verified_fares(table) == [1, 1, 2]
    checkpointed_df, n_rows = scratch.checkpoint_for_iteration(flaky_df)
    assert checkpointed_df.count() == n_rows == 3


def test_crash_at_any_rename_never_exposes_partial_commit(spark, rows, tmp_path):
    old_df = rows((JANUARY, 1), (FEBRUARY, 2), (MARCH, 3))
    new_df = rows((JANUARY, 4), (MARCH, 5), (None, 6))
    for rename_index in count():
        table = MonthlyTable(spark, str(tmp_path / f"table-{rename_index}"))
        table.replace(old_df)
        try:
            with crash_on_rename(rename_index):
                table.replace_months(new_df, ["2024-01", "2024-02"], {"batch": 7})
            break
        except SimulatedCrash:
            pass
        if rename_index > 0:
            with pytest.raises(IncompleteCommitError):
                table.read()
        table.recover()
        expected = ([3, 4, 5, 6], 7) if rename_index > 0 else ([1, 2, 3], None)
        assert (read_verified_fares(table), table.notes().get("batch")) == expected
    assert rename_index > 5


def test_externally_written_table_requires_success_marker(table, rows, tmp_path):
    rows((JANUARY, 1)).drop(MONTH).write.parquet(f"{table.path}/{MONTH}=2024-01")
    with pytest.raises(IncompleteCommitError):
        table.read()
    (tmp_path / "a table" / "_SUCCESS").touch()
    table.append(rows((FEBRUARY, 2)))
    assert read_verified_fares(table) == [1, 2]


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError, match="a table"):
        table.read()


def test_load_error_names_missing_or_unreadable_table(spark, tmp_path):
    (tmp_path / "zone_metrics").mkdir()
    # Deliberately not Parquet.
    (tmp_path / "zone_metrics" / "part-0.parquet").write_text(
        "these bytes are not a table"
    )
    for name in ("daily_metrics", "zone_metrics"):
        with pytest.raises(TableUnavailableError, match=name):
            NamedTables(spark, str(tmp_path)).load_all([name])


def test_snapshot_waits_for_commit_and_reads_consistent_version(
    spark, tmp_path, monkeypatch
):
    store = NamedTables(spark, str(tmp_path))
    original_load = NamedTables.load
    timers = []

    def publish(version):
        with store.change() as change:
            change.replaces.update("ab")
            for name in "ab":
                write_parquet(
                    spark.range(version, version + 1, 1, 1), f"{change.path}/{name}"
                )

    def load_with_concurrent_write(self, name):
        df = original_load(self, name)
        if name == "a" and not timers:
            timers.append(Timer(1, store.recover))
            with crash_on_publish(f"{tmp_path}/b"), pytest.raises(SimulatedCrash):
                publish(2)
            timers[0].start()
        return df

    publish(1)
    monkeypatch.setattr(NamedTables, "load", load_with_concurrent_write)
    tables = store.snapshot("ab")
    publish(3)
    assert [table.collect() for table in tables.values()] == [[(2,)], [(2,)]]
    with pytest.raises(TableUnavailableError):
        store.snapshot("c")
    with crash_on_publish(f"{tmp_path}/b"), pytest.raises(SimulatedCrash):
        publish(4)
    with pytest.raises(IncompleteCommitError):
        store.snapshot("ab", patience_seconds=0)


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert scratch.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.get_checkpoint_dir(make_fake_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_fake_session("yarn"))
