"""Read-only audit and reconciliation queries over the stored layers."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.exact import ExactAggregate
from farelake.operators import measures
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.joins import union_all
from farelake.operators.measures import coalesce_zero
from farelake.operators.metric_tables import DAILY, GOLD_TABLES, union_gold_tables
from farelake.plans.gold import load_gold
from farelake.plans.lake import Lake
from farelake.schema import DATE, FARE, MONTH, REVENUE, TRIPS
from farelake.sources.monthly import MonthlyTable
from farelake.sources.named import NamedTables

_REVENUE_TALLY = ExactAggregate(REVENUE)


def dataset_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count, trip count and revenue for bronze, silver and each gold table.

    Revenue is null for datasets without revenue data and for bronze, whose fares are not cleaned.
    """
    null_revenue = F.lit(None).cast("double")

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        if REVENUE not in df.columns:
            df = df.withColumn(
                REVENUE, F.col(FARE) if name == "silver" else null_revenue
            )
        trip_count = (
            coalesce_zero(F.sum(TRIPS)) if name in GOLD_TABLES else F.count("*")
        )
        totals_df = df.agg(
            F.count("*").alias("n_rows"),
            trip_count.alias(TRIPS),
            _REVENUE_TALLY.of_rows,
        )
        return totals_df.withColumn("dataset", F.lit(name))

    datasets = {**_read_trip_layers(spark, lake), **load_gold(spark, lake.gold)}
    totals_df = union_all(compute_totals(name, df) for name, df in datasets.items())
    return totals_df.select(
        "dataset", "n_rows", TRIPS, _REVENUE_TALLY.rounded_total.alias(REVENUE)
    )


def month_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows per month partition in bronze and silver without reading any data columns."""
    layers = _read_trip_layers(spark, lake).items()
    months_df = union_all(
        df.select(F.lit(name).alias("layer"), MONTH) for name, df in layers
    )
    return (
        months_df.groupBy("layer", MONTH)
        .agg(F.count("*").alias("n_rows"))
        .orderBy("layer", MONTH)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def with_row_numbers(
    tables: Mapping[str, DataFrame], limit: int | None = None
) -> DataFrame:
    """Number each gold table's rows from 1 in sort order, keeping at most `limit` per table."""

    def add_row_number(name: str, df: DataFrame) -> DataFrame:
        table = GOLD_TABLES[name]
        if limit is not None:
            df = table.head(df, limit)
        row_no = F.row_number().over(
            Window.partitionBy(F.lit(name)).orderBy(*table.sort_order)
        )
        return df.select(row_no.alias("row_no"), *table.row_labels, TRIPS)

    numbered_df = union_all(add_row_number(name, df) for name, df in tables.items())
    return numbered_df.select("table_name", "row_no", MONTH, "group_key", TRIPS)


def inspect_tables(tables: Mapping[str, DataFrame], limit: int = 3) -> DataFrame:
    """Return each gold table's row count and first `limit` rows. Empty tables get `row_no` 0."""
    preview_df = with_row_numbers(tables, limit)
    return (
        count_table_rows(tables)
        .join(preview_df, "table_name", "left")
        .fillna({"row_no": 0})
    )


def compare_dates(spark: SparkSession, lake: Lake) -> DataFrame:
    """Join silver trip counts and revenue with gold trip counts by pickup date."""
    trips_df = with_pickup_date(MonthlyTable(spark, lake.silver).read())
    silver_df = measures.summarize(trips_df, [DATE]).toDF(
        DATE, "silver_trips", "silver_revenue"
    )
    gold_df = NamedTables(spark, lake.gold).load(DAILY.name)
    return silver_df.join(
        gold_df.select(DATE, F.col(TRIPS).alias("gold_trips")), DATE, "full"
    ).fillna(0)


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Reconcile each gold table with silver by month. `in_sync` is false where gold is stale."""
    join_keys = ["table_name", MONTH]
    silver_df = measures.summarize(
        MonthlyTable(spark, lake.silver).read(), [MONTH]
    ).select(
        F.explode(F.lit(list(GOLD_TABLES))).alias("table_name"),
        MONTH,
        F.col(TRIPS).alias("silver_trips"),
        F.col(REVENUE).alias("silver_revenue"),
    )
    gold_df = union_gold_tables(load_gold(spark, lake.gold))
    gold_df = gold_df.groupBy(*join_keys).agg(
        F.sum(TRIPS).alias("gold_trips"), _REVENUE_TALLY.of_rows
    )

    revenue_tables = [
        name for name, table in GOLD_TABLES.items() if REVENUE in table.columns
    ]
    gold_revenue = F.when(
        F.col("table_name").isin(revenue_tables),
        coalesce_zero(_REVENUE_TALLY.rounded_total),
    )
    joined_df = gold_df.join(silver_df, join_keys, "full").select(
        *join_keys,
        coalesce_zero("gold_trips").alias("gold_trips"),
        coalesce_zero("silver_trips").alias("silver_trips"),
        gold_revenue.alias("gold_revenue"),
        coalesce_zero("silver_revenue").alias("silver_revenue"),
    )
    trips_match = F.col("gold_trips") == F.col("silver_trips")
    revenue_matches = F.coalesce(
        F.col("gold_revenue") == F.col("silver_revenue"), F.lit(True)
    )
    return joined_df.withColumn("in_sync", trips_match & revenue_matches)


def _read_trip_layers(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {
        "bronze": MonthlyTable(spark, lake.bronze).read(),
        "silver": MonthlyTable(spark, lake.silver).read(),
    }
