"""Builders for trip records and input tables. All records are synthetic test data."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake.schema import (
    TOTAL_AMOUNT,
    DELIVERED_AT,
    DESTINATION,
    DISTANCE,
    DROPOFF,
    FARE,
    FEED_SCHEMA,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    RATE_CODE,
    TIP,
    TRIP_SCHEMA,
    VENDOR,
)

NAN, INF = float("nan"), float("inf")

TRIP_COLUMNS = to_arrow_schema(TRIP_SCHEMA)
FEED_COLUMNS = to_arrow_schema(FEED_SCHEMA)
ZONE_COLUMNS = pa.schema(
    [("LocationID", pa.int64())]
    + [(name, pa.string()) for name in ("borough", "zone_name", "service_zone")]
)
_LEGACY_CHANGES = {
    RATE_CODE: pa.field(RATE_CODE, pa.float64()),
    PASSENGERS: pa.field(PASSENGERS, pa.float64()),
    PAYMENT: pa.field(PAYMENT, pa.int32()),
    "Airport_fee": pa.field("airport_fee", pa.float64()),
    "congestion_surcharge": pa.field("meter_note", pa.string()),
}
LEGACY_COLUMNS = pa.schema(
    [_LEGACY_CHANGES.get(field.name, field) for field in TRIP_COLUMNS][::-1]
)

Record = dict[str, Any]


def trip(
    pickup: str | datetime | None = "2024-01-10 08:00",
    seconds: float | None = 900,
    *,
    miles: float | None = 3.0,
    fare: float | None = 20.0,
    tip: float | None = 4.0,
    riders: float | None = 1,
    origin: int | None = 132,
    destination: int | None = 7,
    payment: int | None = 1,
    vendor: int | None = 1,
    tariff: float | None = 1,
    delivered: str | None = None,
    **other_columns: Any,
) -> Record:
    """Build a trip record. The defaults describe a valid Wednesday morning trip."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    end = (
        None if start is None or seconds is None else start + timedelta(seconds=seconds)
    )
    return {
        VENDOR: vendor,
        PICKUP: start,
        DROPOFF: end,
        PASSENGERS: riders,
        DISTANCE: miles,
        RATE_CODE: tariff,
        ORIGIN: origin,
        DESTINATION: destination,
        PAYMENT: payment,
        FARE: fare,
        TIP: tip,
        DELIVERED_AT: delivered and datetime.fromisoformat(delivered),
        **other_columns,
    }


def write_records(
    path: Path, records: Iterable[Record], schema: pa.Schema = TRIP_COLUMNS
) -> str:
    """Write records to one Parquet file and return its path. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)
    return str(path)


_TABLE_COLUMNS = {
    "raw_trips": TRIP_COLUMNS,
    "feed_trips": FEED_COLUMNS,
    "reissued_trips": TRIP_COLUMNS,
    "legacy_trips": LEGACY_COLUMNS,
    "zone_lookup": ZONE_COLUMNS,
}


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Write each input table to `folder` as two Parquet files. Omitted tables are written empty."""
    for name, schema in _TABLE_COLUMNS.items():
        records = tables.get(name, [])
        midpoint = len(records) // 2
        write_records(
            folder / f"{name}.parquet" / "a.parquet", records[:midpoint], schema
        )
        write_records(
            folder / f"{name}.parquet" / "b.parquet", records[midpoint:], schema
        )
    return str(folder)


# Boundary dates of months and of the reissued period, plus one with a daylight-saving gap.
_DAYS = (
    *(
        "2024-01-01",
        "2024-01-06",
        "2024-01-07",
        "2024-01-08",
        "2024-01-31",
        "2024-02-01",
    ),
    *("2024-02-11", "2024-02-12", "2024-02-14", "2024-02-15", "2024-02-29"),
    *("2023-12-31", "2024-03-01", "2024-03-10"),
)
_ZONES = (1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 0, -4, 2**40)
_EDGE_CASE_AMOUNTS = (
    None,
    NAN,
    INF,
    -INF,
    0.0,
    -0.0,
    1.005,
    2.675,
    -1.005,
    0.004,
    123456789.01,
)
_EDGE_CASE_VALUES = {
    VENDOR: (None, 9),
    PICKUP: (None, datetime(2036, 2, 7, 1), datetime(1960, 5, 1)),
    DROPOFF: (None, datetime(2025, 1, 1), datetime(2024, 1, 1)),
    PASSENGERS: (None, 0, 6, 7, -1),
    DISTANCE: (*_EDGE_CASE_AMOUNTS, 199.99, 200.0, 0.01),
    RATE_CODE: (None, 99),
    "store_and_fwd_flag": (None, "", "n", "Y ", "NaN"),
    ORIGIN: (None,),
    DESTINATION: (None, 77),
    PAYMENT: (None, 0, 5, -1),
    FARE: (*_EDGE_CASE_AMOUNTS, -0.0001, 0.01, 999.99, 1000.0, 500.0, 12.345),
    "extra": _EDGE_CASE_AMOUNTS,
    TIP: _EDGE_CASE_AMOUNTS,
    TOTAL_AMOUNT: _EDGE_CASE_AMOUNTS,
}


def _make_edge_case_trip(rng: random.Random) -> Record:
    pickup = datetime.fromisoformat(rng.choice(_DAYS)) + timedelta(
        hours=rng.choice((0, 2, 3, 6, 12, 17, 18, 21, 23, 23)),
        minutes=rng.choice((0, 0, 15, 30, 45, 59)),
        microseconds=rng.choice((0, 0, 0, 1, 900_000)),
    )
    seconds = rng.choice(
        (60, 60.2, 61, 900, 900, 900, 1800, 1800, 3600, 7201, 17_999, 18_000)
    )
    fare = rng.randrange(800, 1600) / 100
    tip = rng.choice((0, 0.5, 1.01, 2, 2.55, 8))
    record = trip(
        pickup,
        seconds,
        miles=rng.randrange(1, 300) / 100,
        fare=fare,
        tip=tip,
        riders=rng.randint(1, 3),
        origin=rng.choice(_ZONES),
        destination=rng.choice(_ZONES),
        payment=rng.choice((1, 1, 1, 2, 3, 4)),
        vendor=rng.randint(1, 2),
        tariff=rng.choice((1, 1, 1, 2)),
        store_and_fwd_flag="N",
        total_amount=round(fare + tip, 2),
        Airport_fee=0.0,
    )
    for column in rng.sample(sorted(_EDGE_CASE_VALUES), rng.choice((0, 0, 1, 1, 2))):
        record[column] = rng.choice(_EDGE_CASE_VALUES[column])
    return record


def make_edge_case_tables(seed: int = 0) -> dict[str, list[Record]]:
    """Build inputs with many nulls, non-finite and sub-cent amounts, ties, duplicates and hot keys."""
    rng = random.Random(seed)

    def generate_trips(count: int) -> list[Record]:
        return [_make_edge_case_trip(rng) for _ in range(count)]

    def with_edge_case_value(record: Record) -> Record:
        column = rng.choice((FARE, TIP, PASSENGERS))
        return {**record, column: rng.choice(_EDGE_CASE_VALUES[column])}

    def with_negative_zero_fee(record: Record) -> Record:
        return {**record, "Airport_fee": -0.0}

    raw = generate_trips(1200)
    raw += rng.choices(raw[:100], k=120)
    raw += [
        {**record, FARE: -(record[FARE] or 0)}
        for record in rng.choices(raw[:200], k=120)
    ]
    raw += [
        trip("2024-02-12 23:45", origin=1, destination=2, fare=10.0, vendor=None)
    ] * 700
    rng.shuffle(raw)

    feed = generate_trips(400) + [
        with_negative_zero_fee(record) for record in rng.sample(raw, 90)
    ]
    feed += rng.choices(feed, k=120)
    delivery_times = sorted(
        rng.choices([datetime.fromisoformat(day) for day in _DAYS], k=len(feed))
    )
    rng.shuffle(feed)

    legacy_values = (None, NAN, INF, 1.0, 2.0, -0.0, 1.5, 1e19, 2.0**63, -(2.0**63))
    return {
        "raw_trips": raw,
        "feed_trips": [
            {**record, DELIVERED_AT: ts} for record, ts in zip(feed, delivery_times)
        ],
        "reissued_trips": [
            *map(with_negative_zero_fee, raw[:1500]),
            *map(with_edge_case_value, raw[1400:1800]),
            *generate_trips(150),
        ],
        "legacy_trips": [
            {
                **record,
                PASSENGERS: rng.choice(legacy_values),
                RATE_CODE: rng.choice(legacy_values),
                "airport_fee": 1.25,
                "meter_note": rng.choice((None, "", " two\nlines ", "zähler ✓")),
            }
            for record in generate_trips(100)
        ],
        "zone_lookup": [
            dict(zip(ZONE_COLUMNS.names, zone))
            for zone in (
                (1, "North", "Field", "Airport"),
                (2, "North", None, "Airport"),
                (3, "north ", "Field", "airport"),
                (4, "Unknown", "Quay", "Core"),
                (5, None, "Nowhere", None),
                (2**40, "South", "Hill", "Outer"),
                (8, "South", "Unvisited", "Airport"),
            )
        ],
    }
