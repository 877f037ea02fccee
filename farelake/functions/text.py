"""Number formatting and record serialization."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schema import quoted


def format_cents(
    cents: Column, places: int, prefix: str = "", suffix: str = ""
) -> Column:
    """Format a value in cents as a string such as `$1,234.50`, preserving nulls.

    Rounds half to even. The input is in cents because a tie such as 1234.5 is exactly representable
    as a double, while 12.345 is not. Separators are locale-independent.
    """
    rounded = F.rint(cents / 10.0 ** (2 - places)) / 10.0**places
    return F.concat(F.lit(prefix), F.format_number(rounded, places), F.lit(suffix))


def serialize_record(columns: Iterable[str]) -> Column:
    """Serialize a row to canonical JSON for hashing, ignoring column order and null columns."""
    values = (
        F.col(quoted(name)).cast("string").alias(name) for name in sorted(columns)
    )
    return F.to_json(F.struct(*values), {"ignoreNullFields": "true"})
