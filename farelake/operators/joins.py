"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.logic import is_false_or_null
from farelake.schema import TRIP_KEY, PICKUP, ZONE_KEY, quoted

# Assumes narrow rows of a few key columns; this many take well under 200 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_label_df(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    """Create a small one-column DataFrame of labels to join onto, so every label gets a row."""
    labels = F.explode(F.lit(list(values)).cast("array<string>")).alias(name)
    return spark.range(1, numPartitions=1).select(labels)


def broadcast_if_small(side: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow join side if it has at most `MAX_BROADCAST_ROWS` rows.

    A larger side is returned unchanged. The join then shuffles, and adaptive query execution
    splits skewed partitions. Pass a known upper bound as `n_rows` to skip the count.
    """
    if n_rows is None:
        n_rows = side.count()
    return F.broadcast(side) if n_rows <= MAX_BROADCAST_ROWS else side


def _join_on_key(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    predicate: Column | None,
    how: str,
) -> DataFrame:
    # Structs compare field by field, with null equal to null, NaN to NaN and -0.0 to 0.0.
    join_key = F.struct(*map(quoted, columns))
    keys_match = join_key == F.col("other_key")
    condition = keys_match if predicate is None else keys_match & predicate
    return left.join(right.select(join_key.alias("other_key")), condition, how)


def matching(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Semi-join `left` to `right` on `columns` (null-safe) and an optional `predicate`."""
    return _join_on_key(left, right, columns, predicate, "left_semi")


def not_matching(
    left: DataFrame,
    right: DataFrame,
    columns: Sequence[str],
    predicate: Column | None = None,
) -> DataFrame:
    """Anti-join `left` to `right`, returning the rows that `matching` excludes."""
    return _join_on_key(left, right, columns, predicate, "left_anti")


@dataclass(frozen=True)
class Identities:
    """A set of distinct trip keys for semi-joins and anti-joins.

    A small set is broadcast. A large one uses a shuffle join, with the other side pre-filtered by
    `in_reach` so that only rows whose pickup date occurs in the set are shuffled.
    """

    keys: DataFrame
    in_reach: Column | None = None

    @classmethod
    def of(cls, trips: DataFrame, n_rows: int) -> "Identities":
        """Build the key set from `trips`, which has at most `n_rows` rows."""
        keys = trips.select(*TRIP_KEY).distinct()
        if n_rows <= MAX_BROADCAST_ROWS:
            return cls(F.broadcast(keys))
        pickup_day = F.unix_date(F.to_date(PICKUP))
        distinct_days = trips.agg(F.collect_set(pickup_day)).first()[0]
        # Without the hint, Spark uses the compressed file size and broadcasts millions of rows.
        return cls(
            keys.hint("merge"), pickup_day.isin(distinct_days) | pickup_day.isNull()
        )

    def matching(self, df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the rows of `df` that satisfy `predicate` and whose trip key is in this set."""
        candidates = df if self.in_reach is None else df.where(self.in_reach)
        return matching(candidates, self.keys, TRIP_KEY, predicate)

    def not_matching(self, df: DataFrame, predicate: Column | None = None) -> DataFrame:
        """Return the rows of `df` that `matching` excludes."""
        if self.in_reach is None:
            return not_matching(df, self.keys, TRIP_KEY, predicate)
        unmatched = not_matching(
            df.where(self.in_reach), self.keys, TRIP_KEY, predicate
        )
        return df.where(is_false_or_null(self.in_reach)).union(unmatched)


def with_boroughs(df: DataFrame, zones: DataFrame, **zone_columns: str) -> DataFrame:
    """Add a borough column for each `name=zone_column` argument; null for unknown zones."""
    n_zones = zones.count()
    for name, zone_column in zone_columns.items():
        lookup = zones.select(
            F.col(ZONE_KEY).alias(zone_column), F.col("borough").alias(name)
        )
        df = df.join(broadcast_if_small(lookup, n_zones), zone_column, "left")
    return df
