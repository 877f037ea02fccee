"""Joining trips against a set of identity keys that is too large to broadcast."""

import pytest

from farelake.operators import joins
from farelake.plans.lake import run
from farelake.plans.silver import get_current_records
from farelake.plans.update import UpdateReport, update_lake
from farelake.sources.monthly import MonthlyTable
from tests.comparing import Result
from tests.records import trip, write_records


@pytest.fixture(autouse=True)
def every_set_is_large(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def collect_fares(df):
    return sorted(row.fare_amount for row in df.collect())


def test_large_reissue_supersedes_trips_without_broadcast_join(
    spark, lake, raw, tmp_path
):
    original_trips = [
        trip(fare=1, vendor=None),
        trip(fare=2),
        trip("2024-01-11", fare=3),
    ]
    run(spark, write_records(tmp_path / "trips.parquet", original_trips), lake)
    assert update_lake(
        spark, lake, reissued=raw([trip(fare=4, vendor=None)])
    ) == UpdateReport(loaded=1, rejected=0, superseded=1)
    current_df = get_current_records(MonthlyTable(spark, lake.bronze), ["2024-01"])
    assert (
        collect_fares(MonthlyTable(spark, lake.silver).read())
        == collect_fares(current_df)
        == [2, 3, 4]
    )
    assert "Broadcast" not in Result.of(current_df).plan


def test_identity_join_prefilters_by_date_and_matches_null_timestamps(raw):
    identities = joins.Identities.of(raw([trip(), trip(), trip(None)]), 3)
    unmatched = [
        trip(fare=3, vendor=2),
        trip(None, fare=4, vendor=2),
        trip("2024-01-11", fare=5),
    ]
    trips_df = raw([trip(fare=1), trip(fare=1), trip(None, fare=2), *unmatched])
    assert collect_fares(trips_df.where(identities.in_reach)) == [1, 1, 2, 3, 4]
    assert collect_fares(identities.matching(trips_df)) == [1, 1, 2]
    assert collect_fares(identities.not_matching(trips_df)) == [3, 4, 5]
