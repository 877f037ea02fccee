"""Sums, means and rounding that are exact to the cent, regardless of row order.

Summing doubles such as 10.10 and 0.20 gives results that depend on partitioning, so a mean of
exactly half a cent can round either way. Decimals avoid this, but Spark casts a double to a decimal
via a string, which makes an aggregation several times slower.

Amounts are therefore summed as integer-valued doubles. These sums are exact up to 2**53 cents
(about 90 trillion dollars), which is also where a double result can no longer represent cents.
Beyond that they lose precision gradually instead of overflowing.
"""

from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal
from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Fixed-point units per cent, used to store the sub-cent remainder of a value,
# so values are exact to ten decimal places.
_FIXED_POINT_SCALE = 1e8

# The error from scaling by 100 is far below this margin for values under `_FAST_PATH_LIMIT` cents.
_TIE_MARGIN = 1e-3
_FAST_PATH_LIMIT = 1e11


def is_finite(value: Column) -> Column:
    """Check if `value` is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def round2(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero, much faster than `round(value, 2)`.

    Only near-ties and very large values fall back to `round`, which converts them to strings.
    """
    scaled = value * 100
    nearest = F.rint(scaled)
    is_safe = (F.abs(scaled - nearest) < 0.5 - _TIE_MARGIN) & (
        F.abs(scaled) < _FAST_PATH_LIMIT
    )
    # Adding zero normalises the -0.0 that `rint` returns for small negative values to 0.0.
    return F.when(is_safe, nearest / 100 + 0.0).otherwise(F.round(value, 2))


def to_cents(value: Column) -> Column:
    """Convert `value` to the nearest whole number of cents, as a double."""
    return F.rint(round2(value) * 100)


def rounds_below(value: Column, bound: float) -> Column:
    """Evaluate `round2(value) < bound` with a single comparison."""
    bound_cents = (Decimal(str(bound)) * 100).to_integral_value(ROUND_CEILING)
    threshold = float((bound_cents - Decimal("0.5")) / 100)
    return value < threshold if threshold > 0 else value <= threshold


def percent(
    numerator: Column, denominator: Column, places: int | None = None
) -> Column:
    """Return the ratio as a percentage, or null on division by zero. Integers round exactly."""
    if places is None:
        return F.try_divide(numerator * 100.0, denominator)
    scale = 10.0**places
    return F.round(F.try_divide(numerator * (100 * scale), denominator)) / scale


@dataclass(frozen=True)
class ExactAggregate:
    """Mergeable exact sum and count of a column's finite values.

    `of_rows` aggregates the column into a state struct called `name`. These partial aggregates can
    be stored and later combined losslessly with `merged`, so rounded means can be updated
    incrementally. The result properties read their values from the struct.
    """

    source: str
    alias: str | None = None

    @property
    def name(self) -> str:
        """The name of the column that holds the aggregate state."""
        return self.alias or f"{self.source}_tally"

    @cached_property
    def of_rows(self) -> Column:
        """Aggregate expression that builds the state from a group's rows."""
        cents, remainder = self._split()
        return self._pack(F.sum(cents), F.sum(remainder), F.count(cents))

    def of_repeated(self, frequency: Column) -> Column:
        """Build the aggregate state with each row weighted by its `frequency`."""
        cents, remainder = self._split()
        count = F.when(cents.isNotNull() & (frequency > 0), frequency)
        return self._pack(F.sum(cents * count), F.sum(remainder * count), F.sum(count))

    @cached_property
    def merged(self) -> Column:
        """Aggregate expression that merges a group's partial aggregates."""
        return self._pack(*self._field_sums())

    def merged_over(self, window: WindowSpec) -> Column:
        """Merge the partial aggregates over `window`."""
        return self._pack(*(field_sum.over(window) for field_sum in self._field_sums()))

    @cached_property
    def cents(self) -> Column:
        """The sum in cents, or null if there are no values."""
        return (
            F.col(f"{self.name}.whole")
            + F.col(f"{self.name}.parts") / _FIXED_POINT_SCALE
        )

    @cached_property
    def mean_cents(self) -> Column:
        """The mean in cents, or null if there are no values."""
        return F.try_divide(self.cents, F.col(f"{self.name}.count"))

    @cached_property
    def total(self) -> Column:
        """The unrounded sum."""
        return self.cents / 100

    @cached_property
    def mean(self) -> Column:
        """The unrounded mean."""
        return F.try_divide(self.cents, F.col(f"{self.name}.count") * 100)

    @cached_property
    def rounded_total(self) -> Column:
        """The sum rounded to two decimal places, with ties away from zero."""
        return F.round(self.cents) / 100

    @cached_property
    def rounded_mean(self) -> Column:
        """The mean rounded to two decimal places, with ties away from zero."""
        return F.round(self.mean_cents) / 100

    @cached_property
    def rounded_mean_of_rows(self) -> Column:
        """`rounded_mean` as one aggregate expression, since `observe` allows no second step."""
        cents, remainder = self._split()
        return (
            F.round(
                F.try_divide(
                    F.sum(cents) + F.sum(remainder) / _FIXED_POINT_SCALE, F.count(cents)
                )
            )
            / 100
        )

    def _split(self) -> tuple[Column, Column]:
        value = finite(F.col(self.source).cast("double"))
        cents = F.rint(value * 100)
        return cents, F.rint((value - cents / 100) * (100 * _FIXED_POINT_SCALE))

    def _field_sums(self) -> list[Column]:
        return [F.sum(f"{self.name}.{field}") for field in ("whole", "parts", "count")]

    def _pack(self, cents: Column, remainder: Column, count: Column) -> Column:
        fields = cents.alias("whole"), remainder.alias("parts"), count.alias("count")
        return F.struct(*fields).alias(self.name)
