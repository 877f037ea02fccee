"""Trip anomaly detection using robust z-scores within peer groups.

Each of four signals compares one metric against a group of similar trips:

- `detour`: distance, among trips on the same route.
- `fare`: fare, among trips of similar distance with the same rate code.
- `pace`: duration, among trips of similar distance at the same time of day.
- `tip`: tip rate, among trips with the same payment type.

Each peer group's baseline is its median and scaled interquartile range. Unlike the mean and
standard deviation, these are robust to the outliers being detected. If a peer group is too small,
scoring falls back to a coarser group (pickup zone or distance alone), and finally to the global
baseline.
"""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.exact import finite
from farelake.functions.logic import first_match
from farelake.operators import ranks
from farelake.operators.joins import broadcast_if_small
from farelake.operators.measures import coalesce_zero
from farelake.schema import (
    DESTINATION,
    DISTANCE,
    DURATION,
    FARE,
    HOUR,
    TRIP_KEY,
    ORIGIN,
    PAYMENT,
    RATE_CODE,
    TIP,
    TIP_PCT,
)
from farelake.sources.named import NamedTables

BASELINES = "norms"
ANOMALY_THRESHOLD = 5

# As in a rollup, coarser peer groups have nulls in their trailing peer columns.
_PEER_COLUMNS = ["peer_1", "peer_2"]
_GROUP_KEYS = ["signal", *_PEER_COLUMNS]

# Histogram bin width in log space, about 2% of the original value.
_BIN_WIDTH = 0.02

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class _Signal:
    """A `value` compared within groups keyed by `peers`, with spread floored at `min_spread`."""

    value: Column
    peers: tuple[Column, Column]
    min_spread: float


@cache
def _build_signals() -> dict[str, _Signal]:
    def to_key(value: Column | str) -> Column:
        return F.coalesce(value, F.lit(-1)).cast("long")

    distance_bin = F.floor(F.log(DISTANCE) / 0.15)
    tip_rate = finite(F.col(TIP_PCT)) / 100
    # Negative tips are never expected, so treat them as at least as extreme as a 100% tip.
    log_tip_rate = F.when(tip_rate < 0, -F.log(2 - tip_rate)).otherwise(
        F.log1p(tip_rate)
    )
    return {
        "detour": _Signal(F.log(DISTANCE), (to_key(ORIGIN), to_key(DESTINATION)), 0.2),
        "fare": _Signal(F.log(FARE), (distance_bin, to_key(RATE_CODE)), 0.15),
        "pace": _Signal(F.log(DURATION), (distance_bin, F.floor(F.col(HOUR) / 3)), 0.2),
        "tip": _Signal(log_tip_rate, (to_key(PAYMENT), to_key(F.lit(0))), 0.12),
    }


def fit_baselines(silver: DataFrame, path: str, min_peers: int = 3) -> None:
    """Save the median and spread globally and for each group of at least `min_peers` trips."""
    stack_args = []
    for name, signal in _build_signals().items():
        stack_args += [F.lit(name), *signal.peers, F.rint(signal.value / _BIN_WIDTH)]
    binned = silver.select(
        F.stack(F.lit(len(_build_signals())), *stack_args).alias(*_GROUP_KEYS, "step")
    )
    histogram = ranks.histogram(binned.dropna(subset="step"), _GROUP_KEYS, "step")
    exploded = histogram.withColumn(
        "depth", F.explode(F.lit(list(range(len(_PEER_COLUMNS) + 1))))
    )
    peer_keys = (
        F.when(F.col("depth") > i, F.col(name)).alias(name)
        for i, name in enumerate(_PEER_COLUMNS)
    )
    rollup = exploded.groupBy("signal", *peer_keys, "step").agg(
        F.sum(ranks.COUNT).alias(ranks.COUNT)
    )

    iqr = ranks.quantile("step", 75) - ranks.quantile("step", 25)
    baselines = (
        ranks.with_cumulative_counts_unbucketed(rollup, _GROUP_KEYS, "step")
        .groupBy(*_GROUP_KEYS)
        .agg(
            ranks.group_size().alias("peers"),
            (ranks.median("step") * _BIN_WIDTH).alias("centre"),
            (iqr * _BIN_WIDTH / _NORMAL_IQR).alias("spread"),
        )
    )
    is_usable = (F.col("peers") >= min_peers) | F.isnull(_PEER_COLUMNS[0])
    NamedTables(silver.sparkSession, path).replace(
        BASELINES, baselines.where(is_usable)
    )


def score_trips(silver: DataFrame, path: str) -> DataFrame:
    """Return each trip's robust z-score per signal and their L2 norm as `anomaly_score`.

    A deviation is null only when the tip is missing, and then contributes nothing to the score.
    `main_signal` names the largest absolute deviation, and `is_suspicious` flags trips for review.
    """
    baselines = NamedTables(silver.sparkSession, path).load(BASELINES)
    n_groups = dict(baselines.groupBy("signal").count().collect())
    global_stats = {
        row.signal: row for row in baselines.where(F.isnull(_PEER_COLUMNS[0])).collect()
    }
    stat_cols = ["peers", "centre", "spread"]
    trips = silver
    for name, signal in _build_signals().items():
        groups = baselines.where(F.col("signal") == name).select(
            *_PEER_COLUMNS, F.struct(*stat_cols)
        )
        matches_first_key = signal.peers[0] == F.col("peer_1")
        join_conditions = {
            "close": matches_first_key & (signal.peers[1] == F.col("peer_2")),
            "wide": matches_first_key & F.isnull("peer_2"),
        }
        for level, condition in join_conditions.items():
            lookup = broadcast_if_small(
                groups.toDF(*_PEER_COLUMNS, level), n_groups.get(name, 0)
            )
            trips = trips.join(lookup, condition, "left").drop(*_PEER_COLUMNS)
        n_peers, median, spread = (
            F.coalesce(
                f"close.{stat}",
                f"wide.{stat}",
                F.lit(getattr(global_stats.get(name), stat, None)),
            )
            for stat in stat_cols
        )
        # Inflate the scale for small groups, whose median and spread estimates are less reliable.
        scale = F.greatest(spread, F.lit(signal.min_spread)) * F.sqrt(1 + 3 / n_peers)
        deviation = (signal.value - median) / scale
        trips = trips.withColumn(f"{name}_deviation", deviation).drop(*join_conditions)

    abs_z_scores = {
        name: F.abs(coalesce_zero(f"{name}_deviation")) for name in _build_signals()
    }
    score = F.sqrt(sum(z * z for z in abs_z_scores.values()))
    max_z_score = F.greatest(*abs_z_scores.values())
    main_signal = first_match(
        (z == max_z_score, name) for name, z in abs_z_scores.items()
    )
    return trips.select(
        *TRIP_KEY,
        DISTANCE,
        DURATION,
        FARE,
        TIP,
        *(f"{name}_deviation" for name in abs_z_scores),
        score.alias("anomaly_score"),
        F.when(max_z_score > 0, main_signal).alias("main_signal"),
        (score >= ANOMALY_THRESHOLD).alias("is_suspicious"),
    )
