"""Report query entry points over the tables in `data_dir`.

Reports that need one gold table aggregate it on the fly. Reports that need all five materialize
the gold layer first and load its tables by name.
"""

from pyspark.sql import DataFrame, SparkSession

from farelake.datasets import silver_trips, materialize_gold_tables
from farelake.operators.metric_tables import (
    BY_PAYMENT,
    BY_WEEKDAY,
    BY_ZONE,
    DAILY,
    HOURLY,
    union_gold_tables,
)
from farelake.reports import dashboard, findings
from farelake.reports.dashboard import ALL


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months that have trips."""
    return dashboard.available_months(DAILY.from_trips(silver_trips(spark, data_dir)))


def kpis(spark: SparkSession, data_dir: str, selection: str = ALL) -> DataFrame:
    """Return the five dashboard KPIs."""
    return dashboard.kpis(DAILY.from_trips(silver_trips(spark, data_dir)), selection)


def kpis_formatted(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return the five dashboard KPIs formatted as display strings."""
    return dashboard.kpi_cards(
        DAILY.from_trips(silver_trips(spark, data_dir)), selection
    )


def daily_revenue_trend(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return revenue by date."""
    return dashboard.revenue_trend(
        DAILY.from_trips(silver_trips(spark, data_dir)), selection
    )


def daily_summary(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return the dashboard's daily summary table."""
    return dashboard.daily_summary(
        DAILY.from_trips(silver_trips(spark, data_dir)), selection
    )


def hourly_profile(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return mean monthly trips per hour of day, with the time-of-day bucket."""
    return dashboard.hourly_profile(
        HOURLY.from_trips(silver_trips(spark, data_dir)), selection
    )


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly trips per hour of day across all months."""
    return findings.hourly_volume(HOURLY.from_trips(silver_trips(spark, data_dir)))


def trips_by_weekday(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return total trips per day of the week."""
    weekday = BY_WEEKDAY.from_trips(silver_trips(spark, data_dir))
    return dashboard.trips_by_weekday(weekday, selection)


def revenue_by_payment(
    spark: SparkSession, data_dir: str, selection: str = ALL
) -> DataFrame:
    """Return revenue and share of total revenue per payment type."""
    payment = BY_PAYMENT.from_trips(silver_trips(spark, data_dir))
    return dashboard.revenue_by_payment(payment, selection)


def top_zones(spark: SparkSession, data_dir: str, selection: str = ALL) -> DataFrame:
    """Return the top pickup zones by revenue."""
    return dashboard.top_zones(
        BY_ZONE.from_trips(silver_trips(spark, data_dir)), selection
    )


def slice_month(
    spark: SparkSession, data_dir: str, selection: str = "2024-02"
) -> DataFrame:
    """Return the union of all five gold tables, filtered to the selected month."""
    gold = materialize_gold_tables(spark, data_dir)
    return union_gold_tables(
        {name: dashboard.select_month(df, selection) for name, df in gold.items()}
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard metrics for every month selector option."""
    return dashboard.all_panels(materialize_gold_tables(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of trips and mean tip rate per payment type."""
    return findings.payment_mix(silver_trips(spark, data_dir))


def peak_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trips in the evening peak and late-night trough, and their ratio."""
    return findings.peak_ratio(HOURLY.from_trips(silver_trips(spark, data_dir)))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue per trip for weekdays, Saturdays and Sundays."""
    return findings.weekend_comparison(DAILY.from_trips(silver_trips(spark, data_dir)))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key findings from the materialized gold tables, overall and per month."""
    return findings.all_findings(materialize_gold_tables(spark, data_dir))
