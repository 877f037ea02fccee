"""Orchestrate the bronze, silver and gold jobs, with support for resuming interrupted runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.plans.bronze import BronzeReport, build_bronze
from farelake.plans.gold import GoldReport, build_gold
from farelake.plans.silver import SilverReport, build_silver
from farelake.sources.raw import fingerprint
from farelake.sources.scratch import scratch_path
from farelake.sources.store import TransactionalStore

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Lake:
    """Storage paths of the bronze, silver and gold layers."""

    bronze: str
    silver: str
    gold: str

    @classmethod
    def under(cls, root: str) -> Lake:
        """Return a lake with one subdirectory of `root` per layer."""
        return cls(*(f"{root}/{layer}" for layer in LAYERS))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return a new, empty lake in the session's shared scratch directory."""
        return cls.under(scratch_path(spark, "lake"))


@dataclass(frozen=True)
class LayerRun:
    """Run result for one layer. `report` is `None` if the layer was already up to date."""

    layer: str
    seconds: float
    report: BronzeReport | SilverReport | GoldReport | None

    @property
    def rebuilt(self) -> bool:
        """Whether this run wrote the layer."""
        return self.report is not None

    def __str__(self) -> str:
        outcome = (
            f"{self.report.n_rows:,} rows written"
            if self.rebuilt
            else "already finished"
        )
        return f"{self.layer}: {outcome} ({self.seconds:.1f} s)"


def run(
    spark: SparkSession,
    raw_paths: str | Sequence[str],
    lake: Lake,
    rules: CleaningRules = DEFAULT_RULES,
    layers: Sequence[str] = LAYERS,
    resume: bool = False,
) -> list[LayerRun]:
    """Build `layers` in dependency order, each from the stored output of the previous layer.

    A failure aborts the run before downstream layers start. Each layer commits its input version
    in the same transaction as its data. With `resume`, layers whose build metadata still matches
    are skipped, while incomplete or stale layers are rebuilt. Compaction does not change any rows,
    so it does not invalidate downstream layers.
    """
    unknown_layers = set(layers) - set(LAYERS)
    if unknown_layers:
        raise ValueError(
            f"unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    paths = [raw_paths] if isinstance(raw_paths, str) else list(raw_paths)
    jobs = {
        "bronze": partial(build_bronze, spark, paths, lake.bronze),
        "silver": partial(build_silver, spark, lake.bronze, lake.silver, rules),
        "gold": partial(build_gold, spark, lake.silver, lake.gold),
    }
    input_version_getters = {
        "bronze": partial(fingerprint, spark, paths),
        "silver": TransactionalStore(spark, lake.bronze).content_version,
        "gold": TransactionalStore(spark, lake.silver).content_version,
    }

    runs = []
    for layer in (name for name in LAYERS if name in layers):
        start_time = time.monotonic()
        output_store = TransactionalStore(spark, getattr(lake, layer))
        output_store.recover()
        input_version = input_version_getters[layer]()
        build_metadata = {
            "input": input_version,
            "rules": repr(rules) if layer == "silver" else None,
        }
        should_skip = (
            resume
            and input_version is not None
            and output_store.notes().get(BUILT_FROM) == build_metadata
        )
        report = (
            None if should_skip else jobs[layer](notes={BUILT_FROM: build_metadata})
        )
        runs.append(LayerRun(layer, time.monotonic() - start_time, report))
        log.info("%s", runs[-1])
    return runs
