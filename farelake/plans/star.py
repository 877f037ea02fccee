"""Star schema over silver for SQL and BI tools: trip facts with date, zone and payment dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.concurrency import run_in_parallel
from farelake.functions import labels
from farelake.functions.clock import month_label
from farelake.functions.text import serialize_record
from farelake.operators.enrichment import silver_columns
from farelake.operators.joins import broadcast_if_small
from farelake.operators.sieve import split_duplicate_candidates
from farelake.schema import (
    DATE,
    DESTINATION,
    TRIP_KEY,
    INGESTED_AT,
    IS_WEEKEND,
    LOAD_RUN,
    MONTH,
    ORIGIN,
    PASSENGERS,
    PAYMENT,
    PICKUP,
    SOURCE_FILE,
    TIP,
    TRIP_MEASURES,
    WEEKDAY,
    ZONE_KEY,
)
from farelake.sources.monthly import MonthlyTable
from farelake.sources.named import NamedTables
from farelake.sources.scratch import checkpoint
from farelake.sources.store import write_parquet

FACTS = "trips"
DATES = "dates"
ZONES = "zones"
PAYMENTS = "payments"

# Maps each foreign key in the fact table to its dimension table and primary key.
_FOREIGN_KEYS = {
    "date_key": (DATES, "date_key"),
    ORIGIN: (ZONES, ZONE_KEY),
    DESTINATION: (ZONES, ZONE_KEY),
    "payment_key": (PAYMENTS, "payment_key"),
}
_NO_PAYMENT_CODE = "none"
_COPIES_PER_ROW = 1_000


class IntegrityError(RuntimeError):
    """Raised when the new tables fail an integrity check. The existing tables are left unchanged."""


def trip_facts(silver: DataFrame) -> DataFrame:
    """Build the fact table with each trip's ID, dimension keys and measures.

    The ID combines a hash of the source values with the row's index among its exact duplicates, so
    it is independent of other trips. Duplicates are counted and then exploded, because numbering
    them with a window would send all copies of a record to one task. Trips known to be unique are
    not shuffled.
    """
    derived_cols = {INGESTED_AT, SOURCE_FILE, LOAD_RUN, MONTH, *silver_columns()}
    serialized = serialize_record(
        name for name in silver.columns if name not in derived_cols
    )
    digest = F.substring(F.sha2(serialized, 256), 1, 32).alias("digest")
    fact_cols = [*TRIP_KEY, PASSENGERS, *TRIP_MEASURES, TIP, MONTH]
    unique, duplicate_candidates = split_duplicate_candidates(
        silver, [PAYMENT, *fact_cols]
    )
    record_counts = duplicate_candidates.groupBy(digest, PAYMENT, *fact_cols).count()

    chunk_offsets = F.sequence(
        F.lit(_COPIES_PER_ROW), F.col("count") - 1, F.lit(_COPIES_PER_ROW)
    )
    extra_chunks = record_counts.where(F.col("count") > _COPIES_PER_ROW).withColumn(
        "first", F.explode(chunk_offsets)
    )
    repartitioned = extra_chunks.repartition(
        silver.sparkSession.sparkContext.defaultParallelism
    )
    copy_indices = F.sequence(
        "first", F.least("count", F.col("first") + _COPIES_PER_ROW) - 1
    )
    chunks = record_counts.withColumn("first", F.lit(0)).union(repartitioned)
    exploded = chunks.select(
        "digest", PAYMENT, *fact_cols, F.explode(copy_indices).alias("copy")
    )
    numbered = unique.select(digest, PAYMENT, *fact_cols, F.lit(0).alias("copy")).union(
        exploded
    )
    return numbered.select(
        F.concat_ws("-", "digest", "copy").alias("trip_id"),
        F.unix_date(F.to_date(PICKUP)).alias("date_key"),
        F.coalesce(F.col(PAYMENT).cast("string"), F.lit(_NO_PAYMENT_CODE)).alias(
            "payment_key"
        ),
        *fact_cols,
    )


def _distinct_foreign_keys(facts: DataFrame) -> DataFrame:
    """Return the distinct (dimension, key) pairs referenced by `facts`, with keys cast to string."""
    pairs = (
        (F.lit(name), F.col(key).cast("string"))
        for key, (name, _) in _FOREIGN_KEYS.items()
    )
    stacked = F.stack(
        F.lit(len(_FOREIGN_KEYS)), *(expr for pair in pairs for expr in pair)
    )
    return facts.select(stacked.alias("dimension", "key")).distinct()


def _build_dimensions(
    foreign_keys: DataFrame, zones: DataFrame
) -> dict[str, DataFrame]:
    """Build dimensions for the full trip date range, listed or used zones, and used payment codes."""

    def select_keys(dimension: str, key: Column) -> DataFrame:
        return foreign_keys.where(F.col("dimension") == dimension).select(key)

    numeric_key = F.col("key").try_cast("long")
    date_range = select_keys(DATES, numeric_key.cast("int").alias("n")).agg(
        F.sequence(F.min("n"), F.max("n")).alias("all")
    )
    day = F.date_from_unix_date("date_key")
    weekday = F.dayofweek(F.date_from_unix_date("date_key"))
    calendar_cols = {DATE: day, MONTH: month_label(day), WEEKDAY: weekday}
    calendar_cols |= {
        "day_name": labels.day_name(weekday),
        IS_WEEKEND: labels.is_weekend(weekday),
    }
    payment_code = F.col("payment_key").try_cast("long")
    return {
        DATES: date_range.select(F.explode("all").alias("date_key")).withColumns(
            calendar_cols
        ),
        ZONES: zones.join(
            select_keys(ZONES, numeric_key.alias(ZONE_KEY)), ZONE_KEY, "full"
        ),
        PAYMENTS: select_keys(PAYMENTS, F.col("key").alias("payment_key")).withColumns(
            {PAYMENT: payment_code, "payment_label": labels.payment_label(payment_code)}
        ),
    }


def _validate_integrity(
    facts: DataFrame, foreign_keys: DataFrame, dimensions: dict[str, DataFrame]
) -> None:
    _, duplicate_candidates = split_duplicate_candidates(facts, ["trip_id"])
    violations = {
        "a trip id is not unique": duplicate_candidates.groupBy("trip_id")
        .count()
        .where("count > 1")
    }
    for name, key in set(_FOREIGN_KEYS.values()):
        primary_keys = dimensions[name].select(F.col(key).cast("string").alias("key"))
        referenced_keys = foreign_keys.where(F.col("dimension") == name)
        violations[f"{name} has a key twice"] = (
            primary_keys.groupBy("key").count().where("count > 1")
        )
        violations[f"{name} lacks a key of the trips"] = referenced_keys.join(
            primary_keys, "key", "left_anti"
        )
    results = run_in_parallel(
        facts.sparkSession, lambda df: df.isEmpty(), violations.values()
    )
    if not all(results):
        raise IntegrityError(
            "; ".join(
                message for message, passed in zip(violations, results) if not passed
            )
        )


def publish_star(silver: DataFrame, zones: DataFrame, path: str) -> None:
    """Replace all four tables at `path` in one transaction, after validating their keys."""
    spark = silver.sparkSession
    with NamedTables(spark, path).change() as txn:
        txn.replaces.update((FACTS, DATES, ZONES, PAYMENTS))
        facts = MonthlyTable(spark, f"{txn.path}/{FACTS}")
        facts.replace(trip_facts(silver))
        foreign_keys = checkpoint(_distinct_foreign_keys(facts.read()))
        dimensions = _build_dimensions(foreign_keys, zones)
        run_in_parallel(
            spark,
            lambda name: write_parquet(dimensions[name], f"{txn.path}/{name}"),
            dimensions,
        )
        _validate_integrity(
            facts.read(),
            foreign_keys,
            NamedTables(spark, txn.path).load_all(dimensions),
        )


def read_denormalized_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table and join it to its dimension attributes."""
    tables = NamedTables(spark, path).load_all((DATES, ZONES, PAYMENTS))
    dates, zones, payments = map(broadcast_if_small, tables.values())
    trips = (
        MonthlyTable(spark, f"{path}/{FACTS}")
        .read()
        .join(dates.drop(MONTH), "date_key")
    )
    for prefix, join_key in (("pickup", ORIGIN), ("dropoff", DESTINATION)):
        zone_lookup = zones.select(ZONE_KEY, "zone_name", "borough")
        trips = trips.join(
            zone_lookup.toDF(join_key, f"{prefix}_zone", f"{prefix}_borough"), join_key
        )
    return trips.join(payments, "payment_key")
