"""Key findings: payment mix, evening peak ratio and weekend versus weekday comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import labels
from farelake.functions.exact import ExactAggregate, percent, to_cents
from farelake.operators import measures
from farelake.operators.joins import union_all
from farelake.operators.metric_tables import BY_PAYMENT, BY_ZONE, DAILY, HOURLY
from farelake.reports import dashboard
from farelake.schema import DATE, HOUR, IS_WEEKEND, ORIGIN, PAYMENT, REVENUE, TRIPS

# Inclusive hour ranges of the evening peak and the late-night trough.
PEAK_HOURS = (17, 20)
TROUGH_HOURS = (2, 4)


def payment_mix(silver: DataFrame) -> DataFrame:
    """Return the share of trips (not revenue) and mean tip rate per payment type."""
    tip_measures = ["avg_tip_pct"]
    label = labels.payment_label(F.col(PAYMENT)).alias("payment_label")
    totals = measures.merge_totals(
        measures.aggregate_totals(silver, [PAYMENT], tip_measures),
        [label],
        tip_measures,
    )
    share = percent(F.col(TRIPS), F.sum(TRIPS).over(Window.partitionBy()), places=2)
    return totals.select(
        "payment_label",
        TRIPS,
        share.alias("share_pct"),
        measures.measure("avg_tip_pct"),
    )


def hourly_volume(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return mean monthly trips per hour of day."""
    return dashboard.hourly_profile(hourly, by=by).select(*by, HOUR, TRIPS)


def peak_ratio(
    hourly: DataFrame,
    peak: tuple[int, int] = PEAK_HOURS,
    trough: tuple[int, int] = TROUGH_HOURS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return mean trips over the hourly table's peak rows and trough rows, and their ratio."""

    def mean_trips(hour_range: tuple[int, int]) -> Column:
        return F.avg(F.when(F.col(HOUR).between(*hour_range), F.col(TRIPS)))

    return hourly.groupBy(*by).agg(
        mean_trips(peak).alias("peak_trips"),
        mean_trips(trough).alias("trough_trips"),
        F.try_divide(mean_trips(peak), mean_trips(trough)).alias("peak_ratio"),
    )


def weekend_comparison(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return trips and revenue per trip (a ratio of sums) for weekdays, Saturdays and Sundays."""
    revenue_agg = ExactAggregate(REVENUE)
    day_class = F.when(F.col(IS_WEEKEND), labels.day_name(F.dayofweek(DATE))).otherwise(
        "Weekday"
    )
    totals = daily.groupBy(*by, day_class.alias("day_class")).agg(
        F.sum(TRIPS).alias(TRIPS), revenue_agg.of_rows
    )
    revenue_per_trip = F.try_divide(revenue_agg.total, TRIPS)
    return totals.select(
        *by, "day_class", TRIPS, revenue_per_trip.alias("revenue_per_trip")
    )


def card_share(payment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the percentages of trips and revenue paid by card."""

    def card_pct(amount: Column) -> Column:
        card_total = F.sum(F.when(F.col(PAYMENT) == labels.CARD, amount).otherwise(0))
        return F.try_divide(100 * card_total, F.sum(amount))

    revenue_pct = card_pct(to_cents(F.col(REVENUE))).alias("revenue")
    return payment.groupBy(*by).agg(card_pct(F.col(TRIPS)).alias("trips"), revenue_pct)


def top_zone_lead(zone: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the top pickup zone by revenue and its revenue ratio to the second-ranked zone."""
    top_two = dashboard.top_zones(zone, by=by, limit=2).groupBy(*by)
    top_zone = F.min_by(ORIGIN, F.struct(-F.col(REVENUE), ORIGIN)).alias(ORIGIN)
    lead_ratio = F.when(F.count("*") == 2, F.try_divide(F.max(REVENUE), F.min(REVENUE)))
    return top_two.agg(top_zone, lead_ratio.alias("lead"))


# Findings that need no trip-level data, mapped to their source gold table and function.
GOLD_FINDINGS = {
    "available_months": (DAILY, dashboard.available_months),
    "hourly_volume": (HOURLY, hourly_volume),
    "peak_ratio": (HOURLY, peak_ratio),
    "weekend_comparison": (DAILY, weekend_comparison),
    "card_share": (BY_PAYMENT, card_share),
    "top_zone_lead": (BY_ZONE, top_zone_lead),
}


def all_findings(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return all findings as `(selection, finding, label, value)`, overall and per month."""
    by = [dashboard.SELECTION]
    tables = dashboard.expand_month_selections(gold)

    def unpivot_metrics(df: DataFrame) -> tuple[DataFrame, str, str]:
        return df.unpivot(by, None, "name", "figure"), "name", "figure"

    day_class_df = weekend_comparison(tables[DAILY.name], by)
    findings = {
        "hourly_volume": (hourly_volume(tables[HOURLY.name], by), HOUR, TRIPS),
        "peak_ratio": unpivot_metrics(peak_ratio(tables[HOURLY.name], by=by)),
        "day_class_trips": (day_class_df, "day_class", TRIPS),
        "day_class_revenue_per_trip": (day_class_df, "day_class", "revenue_per_trip"),
        "card_share": unpivot_metrics(card_share(tables[BY_PAYMENT.name], by)),
        "top_zone_lead": (top_zone_lead(tables[BY_ZONE.name], by), ORIGIN, "lead"),
    }
    long_dfs = (
        dashboard.to_long_format(name, *source) for name, source in findings.items()
    )
    return union_all(long_dfs).withColumnRenamed("panel", "finding")
