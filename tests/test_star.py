"""Tests for the star schema: fact rows, trip ID stability and integrity checks."""

import pytest

from farelake.datasets import zones
from farelake.operators import sieve
from farelake.plans import star
from tests.comparing import Result, get_data_file_mtimes
from tests.records import trip


def test_trip_ids_are_unique_and_stable_with_many_duplicates(silver):
    def get_id_fare_pairs(records):
        facts = star.trip_facts(silver(records)).collect()
        assert len({fact.trip_id for fact in facts}) == len(facts) == len(records)
        return {(fact.trip_id, fact.fare_amount) for fact in facts}

    base_records = [trip(fare=1), trip(fare=2), trip(fare=2), trip(fare=2, extra=0.5)]
    assert get_id_fare_pairs(base_records) < get_id_fare_pairs(
        [trip(fare=3)] * 2_500 + [trip(fare=2, extra=0.25)] + base_records[::-1]
    )


def test_duplicate_zone_key_fails_without_modifying_published_tables(
    spark, silver, awkward_dir, tmp_path
):
    trips = silver([trip()])
    zones_df = zones(spark, awkward_dir)
    path = str(tmp_path / "star")
    star.publish_star(trips, zones_df, path)
    mtimes_before = get_data_file_mtimes(path)
    with pytest.raises(star.IntegrityError, match="zones has a key twice"):
        star.publish_star(trips, zones_df.union(zones_df), path)
    assert get_data_file_mtimes(path) == mtimes_before


def test_facts_for_unique_trips_require_no_shuffle(silver):
    trips = silver(
        [trip(fare=1), trip(fare=2, payment=None), trip(fare=2, payment=None)]
    )
    split_dfs = sieve.split_duplicate_candidates(trips, ["payment_type", "fare_amount"])
    assert [[row.fare_amount for row in df.collect()] for df in split_dfs] == [
        [1],
        [2, 2],
    ]
    facts = Result.of(star.trip_facts(trips))
    assert len(facts.rows) == 3 and "Exchange" not in facts.plan.split("FileScan")[0]


def test_hash_collisions_in_duplicate_filter_do_not_change_facts(silver, monkeypatch):
    trips = silver(trip(fare=1 + i % 150) for i in range(200))
    expected = sorted(star.trip_facts(trips).collect())
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    assert sorted(star.trip_facts(trips).collect()) == expected
    assert len({fact.trip_id for fact in expected}) == 200


def test_publish_rejects_duplicate_trip_ids(
    spark, silver, awkward_dir, tmp_path, monkeypatch
):
    trips = silver([trip(fare=1), trip(fare=2)])
    facts = star.trip_facts(trips)
    monkeypatch.setattr(star, "trip_facts", lambda _: facts.union(facts.limit(1)))
    with pytest.raises(star.IntegrityError, match="a trip id is not unique"):
        star.publish_star(trips, zones(spark, awkward_dir), str(tmp_path / "star"))
