"""Checks for billing errors that the cleaning rules do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import ExactAggregate, is_finite, to_cents
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules, checks, is_valid
from farelake.operators.enrichment import with_pickup_date
from farelake.operators.measures import coalesce_zero, trip_count_agg
from farelake.schema import (
    TOTAL_AMOUNT,
    DATE,
    FARE,
    TRIP_KEY,
    MONTH,
    REVENUE,
    TIP,
    TRIPS,
    VENDOR,
)

# The charges that should add up to the amount billed.
CHARGE_COLUMNS = (
    FARE,
    "extra",
    "mta_tax",
    TIP,
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
)


def reversed_revenue(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Compute daily total and reversed silver trips, with gross, reversed and net revenue.

    A reversal has the same trip key as the original and a negated fare. Cleaning drops it but keeps
    the original, which overstates revenue. One aggregation counts both per trip key and amount, and
    the smaller count is the number of reversed trips, which avoids a self-join.
    """
    is_reversal = F.col(FARE) < 0
    fare_counts = (
        raw.where(checks(rules)["month"] & (is_reversal | is_valid(rules)))
        .groupBy(*TRIP_KEY, F.abs(FARE).alias("amount"))
        .agg(
            F.count_if(~is_reversal).alias("trips"),
            F.count_if(is_reversal).alias("reversals"),
        )
        .where(F.col("trips") > 0)
    )

    n_trips = F.col("trips")
    n_reversed = F.least("trips", "reversals")
    weights = {
        REVENUE: n_trips,
        "reversed_revenue": n_reversed,
        "net_revenue": n_trips - n_reversed,
    }
    daily_totals = (
        with_pickup_date(fare_counts)
        .groupBy(DATE)
        .agg(
            F.sum(n_trips).alias(TRIPS),
            F.sum(n_reversed).alias("reversed_trips"),
            *(
                ExactAggregate("amount", name).of_repeated(weight)
                for name, weight in weights.items()
            ),
        )
        .withColumns(
            {
                name: coalesce_zero(ExactAggregate("amount", name).rounded_total)
                for name in weights
            }
        )
    )
    return daily_totals.select(
        DATE, TRIPS, REVENUE, "reversed_trips", "reversed_revenue", "net_revenue"
    )


def audit_totals(silver: DataFrame) -> DataFrame:
    """Reconcile billed totals against summed charges, and report mismatches per vendor and month.

    Amounts are compared in whole cents. A missing charge counts as zero, while a trip with a null
    or non-finite total is reported as unchecked.
    """

    def to_cents_or_null(col_name: str) -> Column:
        return F.when(is_finite(F.col(col_name)), to_cents(F.col(col_name)))

    expected_total = sum(
        coalesce_zero(to_cents_or_null(col_name)) for col_name in CHARGE_COLUMNS
    )
    reconciled = silver.select(
        VENDOR, MONTH, (to_cents_or_null(TOTAL_AMOUNT) - expected_total).alias("gap")
    )
    diff_cents = F.col("gap")
    return reconciled.groupBy(VENDOR, MONTH).agg(
        trip_count_agg(),
        F.count_if(diff_cents.isNull()).alias("unchecked_trips"),
        F.count_if(diff_cents != 0).alias("mismatched_trips"),
        (coalesce_zero(F.sum(F.when(diff_cents > 0, diff_cents))) / 100).alias(
            "overbilled"
        ),
        (coalesce_zero(F.sum(F.when(diff_cents < 0, -diff_cents))) / 100).alias(
            "underbilled"
        ),
    )
