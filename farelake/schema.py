"""Trip record column names, schemas and required-column validation."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw column names, as they appear in the taxi meter export.
VENDOR = "VendorID"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
PASSENGERS = "passenger_count"
DISTANCE = "trip_distance"
RATE_CODE = "RatecodeID"
ORIGIN = "PULocationID"
DESTINATION = "DOLocationID"
PAYMENT = "payment_type"
FARE = "fare_amount"
TIP = "tip_amount"
TOTAL_AMOUNT = "total_amount"
DELIVERED_AT = "delivered_at"

# Columns added by the bronze, silver and gold layers.
INGESTED_AT = "ingested_at"
SOURCE_FILE = "source_file"
LOAD_RUN = "load_run"
IS_REISSUE = "is_reissue"
MONTH = "pickup_month"
DATE = "pickup_date"
HOUR = "pickup_hour"
WEEKDAY = "pickup_dayofweek"
TIME_OF_DAY = "time_of_day"
IS_WEEKEND = "is_weekend"
DURATION = "trip_duration_min"
SPEED = "speed_mph"
TIP_PCT = "tip_pct"
TRIPS = "total_trips"
REVENUE = "total_revenue"

# Join key of the zone lookup table.
ZONE_KEY = "LocationID"

ROUTE = (ORIGIN, DESTINATION)

# Records have no primary key. These columns approximate a natural key, but may not be unique.
TRIP_KEY = (VENDOR, PICKUP, DROPOFF, ORIGIN, DESTINATION)

# Continuous measures of a silver trip record.
TRIP_MEASURES = (DISTANCE, FARE, DURATION, SPEED, TIP_PCT)

# Columns required to build the layers. All other columns are passed through.
REQUIRED_COLUMNS = (
    PICKUP,
    DROPOFF,
    PASSENGERS,
    DISTANCE,
    ORIGIN,
    DESTINATION,
    PAYMENT,
    FARE,
    TIP,
)

TRIP_SCHEMA = StructType(
    [
        StructField(VENDOR, LongType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField(PASSENGERS, LongType()),
        StructField(DISTANCE, DoubleType()),
        StructField(RATE_CODE, LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField(ORIGIN, LongType()),
        StructField(DESTINATION, LongType()),
        StructField(PAYMENT, LongType()),
        StructField(FARE, DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField(TIP, DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField(TOTAL_AMOUNT, DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
    ]
)

# A feed record is a trip record plus its delivery timestamp.
FEED_SCHEMA = StructType([*TRIP_SCHEMA, StructField(DELIVERED_AT, TimestampNTZType())])


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def require_trip_columns(column_names: Iterable[str], source: str) -> None:
    """Raise `SchemaError` naming `source` if any required column is missing (case-insensitive)."""
    present = {name.lower() for name in column_names}
    missing = [name for name in REQUIRED_COLUMNS if name.lower() not in present]
    if missing:
        raise SchemaError(f"{source} lacks required trip columns: {', '.join(missing)}")


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
