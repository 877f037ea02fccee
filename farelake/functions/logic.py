"""Expression builders for conditions, lookups and literals."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_false_or_null(condition: Column) -> Column:
    """Check if `condition` is false or null. The result is never null."""
    return ~F.coalesce(condition, F.lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from `(condition, value)` pairs, falling back to `default`."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def double_array(values: Iterable) -> Column:
    """Build a possibly nested array literal of finite doubles in a single JVM call."""

    def to_sql(item: Any) -> str:
        if isinstance(item, Iterable):
            return f"array({', '.join(map(to_sql, item))})"
        return f"{float(item)!r}D"

    return F.expr(to_sql(values))


def map_lookup(key: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `key` in a small literal mapping, returning `default` for null or missing keys."""
    return first_match(
        ((key == code, value) for code, value in mapping.items()), default
    )
