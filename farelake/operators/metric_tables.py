"""The five gold tables, and the running totals from which all of them can be derived."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import labels
from farelake.operators import measures
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.joins import union_all
from farelake.schema import (
    DATE,
    HOUR,
    IS_WEEKEND,
    MONTH,
    ORIGIN,
    PAYMENT,
    PICKUP,
    REVENUE,
    TIME_OF_DAY,
    TRIPS,
    WEEKDAY,
)

# All measures used by the gold tables, excluding the trip count.
GOLD_MEASURES = (
    REVENUE,
    "avg_fare",
    "avg_distance",
    "avg_duration_min",
    "total_tips",
    "avg_tip_pct",
    "avg_passengers",
)

# The silver columns that the gold tables are computed from.
GOLD_INPUT_COLUMNS = (
    *(PICKUP, MONTH, HOUR, ORIGIN, PAYMENT),
    *(agg.source for agg in measures.required_tallies(GOLD_MEASURES)),
)

# Running totals are kept at two grains. A combined grain would multiply their cardinalities, and no
# table needs it.
_TIME_KEY = (MONTH, DATE, HOUR)
_ZONE_PAYMENT_KEY = (MONTH, ORIGIN, PAYMENT)
_TOTALS_KEY = (MONTH, DATE, HOUR, ORIGIN, PAYMENT)


@dataclass(frozen=True)
class MetricTable:
    """Definition of a gold table with one row per month and value of `key`.

    `order` lists the sort columns, with a leading `-` for descending, and defines a total order.
    `labels` are functions of the key and are computed after aggregation, once per output row.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    order: tuple[str, ...]
    labels: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    preview_rows: int = 5

    @property
    def measures(self) -> list[str]:
        """The table's measures, excluding the trip count."""
        return [name for name in self.columns if name in GOLD_MEASURES]

    @cached_property
    def sort_order(self) -> list[Column]:
        """The sort expressions used to write and display the table."""
        return [
            F.desc(name[1:]) if name[0] == "-" else F.asc(name) for name in self.order
        ]

    def from_trips(self, silver: DataFrame) -> DataFrame:
        """Aggregate this table directly from silver, reading only the columns it needs."""
        totals = measures.aggregate_totals(
            with_pickup_date(silver), (MONTH, self.key), self.measures
        )
        return totals.select(*self._output)

    def from_totals(self, totals: DataFrame) -> DataFrame:
        """Derive this table from `running_totals`."""
        has_date = F.col(DATE).isNotNull()
        grain_totals = totals.where(
            ~has_date if self.key in _ZONE_PAYMENT_KEY else has_date
        )
        grain_totals = grain_totals.withColumn(WEEKDAY, F.dayofweek(DATE))
        return measures.merge_totals(
            grain_totals, (MONTH, self.key), self.measures
        ).select(*self._output)

    def head(self, df: DataFrame, n: int | None = None) -> DataFrame:
        """Return the top `n` rows (default `preview_rows`) in table order, without a full sort."""
        return df.orderBy(*self.sort_order).limit(self.preview_rows if n is None else n)

    @cached_property
    def row_labels(self) -> list[Column]:
        """The composite key of a row across all five tables: table, month and key as a string."""
        return [
            F.lit(self.name).alias("table_name"),
            F.col(MONTH),
            F.col(self.key).cast("string").alias("group_key"),
        ]

    @cached_property
    def _output(self) -> list[Column | str]:
        derived = {
            name: label(F.col(self.key)).alias(name)
            for name, label in self.labels.items()
        }
        derived |= {name: measures.measure(name) for name in self.measures}
        return [derived.get(name, name) for name in self.columns]


_BASE_MEASURES = (TRIPS, REVENUE, "avg_fare", "avg_distance")

HOURLY = MetricTable(
    name="hourly_metrics",
    key=HOUR,
    columns=(
        MONTH,
        HOUR,
        TIME_OF_DAY,
        *_BASE_MEASURES,
        "avg_duration_min",
        "avg_tip_pct",
        "avg_passengers",
    ),
    order=(MONTH, HOUR),
    labels={TIME_OF_DAY: labels.time_of_day},
)
DAILY = MetricTable(
    name="daily_metrics",
    key=DATE,
    columns=(DATE, MONTH, IS_WEEKEND, *_BASE_MEASURES, "total_tips", "avg_tip_pct"),
    order=(DATE,),
    labels={IS_WEEKEND: lambda day: labels.is_weekend(F.dayofweek(day))},
)
BY_ZONE = MetricTable(
    name="zone_metrics",
    key=ORIGIN,
    columns=(ORIGIN, MONTH, *_BASE_MEASURES, "avg_tip_pct"),
    order=(f"-{TRIPS}", ORIGIN, MONTH),
)
BY_PAYMENT = MetricTable(
    name="payment_metrics",
    key=PAYMENT,
    columns=(PAYMENT, MONTH, TRIPS, REVENUE, "avg_tip_pct"),
    order=(MONTH, f"-{TRIPS}", PAYMENT),
    preview_rows=20,
)
BY_WEEKDAY = MetricTable(
    name="weekday_metrics",
    key=WEEKDAY,
    columns=(
        WEEKDAY,
        IS_WEEKEND,
        MONTH,
        TRIPS,
        "avg_fare",
        "avg_distance",
        "avg_tip_pct",
        "day_name",
    ),
    order=(WEEKDAY, MONTH),
    labels={IS_WEEKEND: labels.is_weekend, "day_name": labels.day_name},
    preview_rows=20,
)

GOLD_TABLES = {
    table.name: table for table in (HOURLY, DAILY, BY_ZONE, BY_PAYMENT, BY_WEEKDAY)
}


def running_totals(silver: DataFrame) -> DataFrame:
    """Compute the unrounded totals for all five tables in one scan and one small shuffle.

    Rows with a date are hourly totals; the others are monthly totals per zone and payment code.
    The number of rows does not depend on the number of trips.
    """
    grouped = with_pickup_date(silver).groupingSets(
        [_TIME_KEY, _ZONE_PAYMENT_KEY], *_TOTALS_KEY
    )
    return grouped.agg(*measures.total_aggs(GOLD_MEASURES))


def add_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge the running totals of two sets of trips."""
    return measures.merge_totals(left.unionByName(right), _TOTALS_KEY, GOLD_MEASURES)


def union_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union gold tables under a common schema, filling missing measures with null."""

    def align_schema(table: MetricTable, df: DataFrame) -> DataFrame:
        null_value = F.lit(None).cast("double")
        values = (
            name if name in table.columns else null_value.alias(name)
            for name in GOLD_MEASURES
        )
        return df.select(*table.row_labels, TRIPS, *values)

    return union_all(align_schema(GOLD_TABLES[name], df) for name, df in tables.items())
