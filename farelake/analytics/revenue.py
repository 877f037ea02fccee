"""Revenue analytics by zone and time period."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.exact import ExactAggregate, percent
from farelake.operators import measures
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.measures import FARES, coalesce_zero
from farelake.operators.series import fill_gaps, filter_by_pickup_period
from farelake.period import Period
from farelake.schema import (
    DATE,
    FARE,
    MONTH,
    ORIGIN,
    PAYMENT,
    REVENUE,
    TIME_OF_DAY,
    TRIPS,
    ZONE_KEY,
)

CUBE_DIMENSIONS = (MONTH, TIME_OF_DAY, ORIGIN, PAYMENT)
_CUBE_MEASURES = (REVENUE, "avg_fare", "avg_tip_pct")


def cube(silver: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and means over `CUBE_DIMENSIONS`, including all subtotals.

    `rollup_mask` has a bit set per rolled-up dimension (first dimension in the highest bit), which
    distinguishes a subtotal from a null payment code. The 16 grouping sets are expanded from
    pre-aggregated totals rather than individual trips.
    """
    base_totals = measures.aggregate_totals(silver, CUBE_DIMENSIONS, _CUBE_MEASURES)
    totals = base_totals.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        *measures.merge_total_aggs(_CUBE_MEASURES),
    )
    return measures.finalize_measures(
        totals, ["rollup_mask", *CUBE_DIMENSIONS], _CUBE_MEASURES
    )


def rank_zones(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank all pickup zones by revenue, with zone names and individual and cumulative shares."""
    zone_lookup = zones.select(F.col(ZONE_KEY).alias(ORIGIN), "zone_name", "borough")
    totals = measures.aggregate_totals(silver, [ORIGIN]).join(
        zone_lookup, ORIGIN, "left"
    )

    # Unpartitioned windows are safe here because there is only one row per zone.
    cents = F.round(FARES.cents)
    rank_window = Window.orderBy(cents.desc(), ORIGIN)
    total_cents = F.sum(cents).over(Window.partitionBy())
    return totals.select(
        *zone_lookup.columns,
        TRIPS,
        measures.measure(REVENUE),
        F.row_number().over(rank_window).alias("revenue_rank"),
        percent(cents, total_cents).alias("share_pct"),
        percent(F.sum(cents).over(rank_window), total_cents).alias("cumulative_pct"),
    )


def rank_daily_top_zones(silver: DataFrame, limit: int = 15) -> DataFrame:
    """Return each day's top pickup zones by revenue and their previous-day rank among all zones."""
    daily_totals = measures.summarize(with_pickup_date(silver), [DATE, ORIGIN])
    rank_window = Window.partitionBy(DATE).orderBy(F.desc(REVENUE), ORIGIN)
    ranked = daily_totals.withColumn("revenue_rank", F.row_number().over(rank_window))

    zone_window = Window.partitionBy(ORIGIN).orderBy(DATE)
    has_previous_day = F.lag(DATE).over(zone_window) == F.date_sub(DATE, 1)
    previous_rank = F.when(has_previous_day, F.lag("revenue_rank").over(zone_window))
    return ranked.select(
        DATE,
        ORIGIN,
        "revenue_rank",
        TRIPS,
        REVENUE,
        previous_rank.alias("previous_rank"),
    ).where(F.col("revenue_rank") <= limit)


def month_over_month_change(silver: DataFrame, before: str, after: str) -> DataFrame:
    """Compare each zone's trips and revenue across two months, with the daily revenue ratio."""
    months = {"before": before, "after": after}
    monthly_totals = measures.summarize(
        silver.where(F.col(MONTH).isin(before, after)), [ORIGIN, MONTH]
    )
    pivot_aggs = (
        coalesce_zero(F.max(F.when(F.col(MONTH) == month, F.col(source_col)))).alias(
            f"{metric}_{suffix}"
        )
        for metric, source_col in (("trips", TRIPS), ("revenue", REVENUE))
        for suffix, month in months.items()
    )
    daily_before, daily_after = (
        F.col(f"revenue_{suffix}") / Period.of_month(month).days
        for suffix, month in months.items()
    )
    ratio = F.try_divide(daily_after, daily_before)
    return (
        monthly_totals.groupBy(ORIGIN)
        .agg(*pivot_aggs)
        .withColumn("daily_revenue_ratio", ratio)
    )


def rolling_revenue(silver: DataFrame, period: Period) -> DataFrame:
    """Compute daily, rolling seven-day and month-to-date revenue per zone for each day of `period`.

    The seven-day total is null for the first six days of the period.
    """
    daily_totals = measures.aggregate_totals(
        with_pickup_date(filter_by_pickup_period(silver, period)), [ORIGIN, DATE]
    )
    series = fill_gaps(daily_totals, [ORIGIN], DATE, period.first, period.last)

    windows = {
        "revenue_7d": Window.partitionBy(ORIGIN).orderBy(DATE).rowsBetween(-6, 0),
        "revenue_month_to_date": Window.partitionBy(
            ORIGIN, F.trunc(DATE, "month")
        ).orderBy(DATE),
    }
    revenue_7d, revenue_mtd = (ExactAggregate(FARE, name) for name in windows)
    series = series.withColumns(
        {name: FARES.merged_over(window) for name, window in windows.items()}
    )
    has_full_week = F.col(DATE) >= period.first + timedelta(days=6)
    return series.select(
        ORIGIN,
        DATE,
        coalesce_zero(TRIPS).alias(TRIPS),
        coalesce_zero(FARES.rounded_total).alias(REVENUE),
        F.when(has_full_week, coalesce_zero(revenue_7d.rounded_total)).alias(
            revenue_7d.name
        ),
        coalesce_zero(revenue_mtd.rounded_total).alias(revenue_mtd.name),
    )
