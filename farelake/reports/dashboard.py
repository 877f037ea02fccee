"""The dashboard's cards, charts and table, each computed from one gold table.

`selection` is the month selector's value: a month as `yyyy-MM`, or `All`. `by` lists additional
grouping columns, which `all_panels` uses to compute every selection at once.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import labels
from farelake.functions.exact import ExactAggregate, percent, to_cents
from farelake.functions.text import format_cents
from farelake.operators.joins import union_all
from farelake.operators.measures import coalesce_zero
from farelake.operators.metric_tables import (
    BY_PAYMENT,
    BY_WEEKDAY,
    BY_ZONE,
    DAILY,
    HOURLY,
)
from farelake.schema import (
    DATE,
    HOUR,
    IS_WEEKEND,
    MONTH,
    ORIGIN,
    PAYMENT,
    REVENUE,
    TIME_OF_DAY,
    TRIPS,
    WEEKDAY,
)

ALL = "All"
SELECTION = "selection"
TOP_ZONES = 15

_REVENUE_TALLY = ExactAggregate(REVENUE)
_DAILY_MEANS = {
    name: ExactAggregate(name) for name in ("avg_fare", "avg_distance", "avg_tip_pct")
}


def select_month(df: DataFrame, selection: str) -> DataFrame:
    """Filter a gold table to the selected month, or return it unfiltered for `All`."""
    return df if selection == ALL else df.where(F.col(MONTH) == selection)


def available_months(daily: DataFrame) -> DataFrame:
    """Return the month selector's options, excluding `All`."""
    return daily.select(MONTH).distinct().orderBy(MONTH)


def _kpi_totals(daily: DataFrame, selection: str, by: Sequence[str]) -> DataFrame:
    agg_exprs = (agg.of_rows for agg in (_REVENUE_TALLY, *_DAILY_MEANS.values()))
    total_trips = coalesce_zero(F.sum(TRIPS)).alias(TRIPS)
    return select_month(daily, selection).groupBy(*by).agg(total_trips, *agg_exprs)


def kpis(daily: DataFrame, selection: str = ALL, by: Sequence[str] = ()) -> DataFrame:
    """Compute the five dashboard KPIs.

    The three averages are means of the daily means, not weighted by trip count.
    """
    return _kpi_totals(daily, selection, by).select(
        *by,
        TRIPS,
        coalesce_zero(_REVENUE_TALLY.total).alias(REVENUE),
        *(agg.mean.alias(name) for name, agg in _DAILY_MEANS.items()),
    )


def kpi_cards(daily: DataFrame, selection: str = ALL) -> DataFrame:
    """Return the KPIs formatted as display strings for the dashboard cards."""
    fare, distance, tip_rate = (agg.mean_cents for agg in _DAILY_MEANS.values())
    return _kpi_totals(daily, selection, ()).select(
        F.format_number(TRIPS, 0).alias(TRIPS),
        format_cents(coalesce_zero(_REVENUE_TALLY.cents), 0, prefix="$").alias(REVENUE),
        format_cents(fare, 2, prefix="$").alias("avg_fare"),
        format_cents(distance, 2, suffix=" mi").alias("avg_distance"),
        format_cents(tip_rate, 1, suffix="%").alias("avg_tip_pct"),
    )


def revenue_trend(daily: DataFrame, selection: str = ALL) -> DataFrame:
    """Return revenue by date, with the weekend flag used to colour the line chart."""
    return (
        select_month(daily, selection).select(DATE, REVENUE, IS_WEEKEND).orderBy(DATE)
    )


def daily_summary(daily: DataFrame, selection: str = ALL) -> DataFrame:
    """Return the daily summary table with display headings and formatted counts and amounts."""
    display_cols = {
        "Date": F.col(DATE).cast("string"),
        "Trips": F.format_number(TRIPS, 0),
        "Revenue": format_cents(to_cents(F.col(REVENUE)), 0, prefix="$"),
        "Avg Fare": format_cents(to_cents(F.col("avg_fare")), 2, prefix="$"),
        "Avg Distance": F.col("avg_distance"),
        "Avg Tip %": F.col("avg_tip_pct"),
        "Weekend": F.col(IS_WEEKEND),
    }
    sorted_df = select_month(daily, selection).orderBy(DATE)
    return sorted_df.select(
        *(expr.alias(heading) for heading, expr in display_cols.items())
    )


def hourly_profile(
    hourly: DataFrame, selection: str = ALL, by: Sequence[str] = ()
) -> DataFrame:
    """Return mean monthly (not daily) trips per hour, excluding months with no row for the hour."""
    grouped = select_month(hourly, selection).groupBy(*by, HOUR, TIME_OF_DAY)
    return grouped.agg(F.avg(TRIPS).alias(TRIPS)).orderBy(*by, HOUR)


def trips_by_weekday(
    weekday: DataFrame, selection: str = ALL, by: Sequence[str] = ()
) -> DataFrame:
    """Return total trips per day of the week, starting with Sunday."""
    grouped = select_month(weekday, selection).groupBy(
        *by, "day_name", WEEKDAY, IS_WEEKEND
    )
    return grouped.agg(F.sum(TRIPS).alias(TRIPS)).orderBy(*by, WEEKDAY)


def revenue_by_payment(
    payment: DataFrame, selection: str = ALL, by: Sequence[str] = ()
) -> DataFrame:
    """Return revenue and share of total revenue per payment type."""
    label = labels.payment_label(F.col(PAYMENT)).alias("payment_label")
    totals = (
        select_month(payment, selection).groupBy(*by, label).agg(_REVENUE_TALLY.of_rows)
    )
    grand_total_cents = F.sum(_REVENUE_TALLY.cents).over(Window.partitionBy(*by))
    share = percent(_REVENUE_TALLY.cents, grand_total_cents, places=2)
    return totals.select(
        *by,
        "payment_label",
        _REVENUE_TALLY.total.alias(REVENUE),
        share.alias("share_pct"),
    )


def top_zones(
    zone: DataFrame,
    selection: str = ALL,
    by: Sequence[str] = (),
    limit: int = TOP_ZONES,
) -> DataFrame:
    """Return the top pickup zones by revenue, breaking ties by lowest zone ID."""
    totals = (
        select_month(zone, selection).groupBy(*by, ORIGIN).agg(_REVENUE_TALLY.of_rows)
    )
    revenue_df = totals.select(*by, ORIGIN, _REVENUE_TALLY.total.alias(REVENUE))
    sort_keys = F.desc(REVENUE), ORIGIN
    if not by:
        return revenue_df.orderBy(*sort_keys).limit(limit)
    row_num = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    return (
        revenue_df.withColumn("place", row_num)
        .where(F.col("place") <= limit)
        .drop("place")
    )


# Maps each panel name to its source gold table and the function that computes it.
PANELS = {
    "kpis": (DAILY, kpis),
    "kpis_formatted": (DAILY, kpi_cards),
    "daily_revenue_trend": (DAILY, revenue_trend),
    "daily_summary": (DAILY, daily_summary),
    "hourly_profile": (HOURLY, hourly_profile),
    "trips_by_weekday": (BY_WEEKDAY, trips_by_weekday),
    "revenue_by_payment": (BY_PAYMENT, revenue_by_payment),
    "top_zones": (BY_ZONE, top_zones),
}


def expand_month_selections(gold: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Explode each gold row into two, with `selection` set to its month and to `All`."""
    selection_expr = F.explode(F.array(F.lit(ALL), MONTH))
    return {name: df.withColumn(SELECTION, selection_expr) for name, df in gold.items()}


def to_long_format(
    panel: str, df: DataFrame, label_col: str, value_col: str
) -> DataFrame:
    """Project a panel's label and value columns to `(selection, panel, label, value)`."""
    return df.select(
        SELECTION,
        F.lit(panel).alias("panel"),
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )


def all_panels(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return all dashboard metrics as `(selection, panel, label, value)` for every selection."""
    by = [SELECTION]
    tables = expand_month_selections(gold)

    # The KPIs for `All` use a global aggregate, so they are present even when gold is empty.
    daily = gold[DAILY.name]
    kpi_df = kpis(daily.withColumnRenamed(MONTH, SELECTION), by=by).unionByName(
        kpis(daily).withColumn(SELECTION, F.lit(ALL))
    )

    hourly_df = hourly_profile(tables[HOURLY.name], by=by)
    weekday_df = trips_by_weekday(tables[BY_WEEKDAY.name], by=by)
    payment_df = revenue_by_payment(tables[BY_PAYMENT.name], by=by)
    return union_all(
        [
            to_long_format(
                "kpis", kpi_df.unpivot(by, None, "card", "figure"), "card", "figure"
            ),
            to_long_format("daily_revenue_trend", tables[DAILY.name], DATE, REVENUE),
            to_long_format("hourly_profile", hourly_df, HOUR, TRIPS),
            to_long_format("trips_by_weekday", weekday_df, "day_name", TRIPS),
            to_long_format("revenue_by_payment", payment_df, "payment_label", REVENUE),
            to_long_format(
                "top_zones", top_zones(tables[BY_ZONE.name], by=by), ORIGIN, REVENUE
            ),
        ]
    )
