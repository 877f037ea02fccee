"""Bronze job: ingest raw files as-is, add lineage columns and partition by pickup month."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.enrichment import with_lineage
from farelake.operators.joins import union_all
from farelake.sources import drift
from farelake.sources.monthly import MonthlyTable, bucket_rare_months
from farelake.sources.raw import read_trips

log = logging.getLogger(__name__)

_ROWS_READ_METRIC = "rows read"


@dataclass(frozen=True)
class SourceReport:
    """Row count, schema, schema drift and cast failure counts for one raw source."""

    path: str
    n_rows: int
    schema: StructType
    differences: list[str]
    lost_values: dict[str, int]

    def __str__(self) -> str:
        lines = [
            f"{self.path}: {self.n_rows:,} rows, {len(self.schema)} columns",
            self.schema.simpleString(),
            *self.differences,
            *(
                f"{name}: {n:,} values lost in conversion"
                for name, n in self.lost_values.items()
            ),
        ]
        return "\n  ".join(lines)


@dataclass(frozen=True)
class BronzeReport:
    """Sources read and month partitions written. A `None` month means a null pickup time."""

    sources: list[SourceReport]
    months: list[str | None]

    @property
    def n_rows(self) -> int:
        """The total row count of the layer."""
        return sum(source.n_rows for source in self.sources)

    def __str__(self) -> str:
        summary = f"bronze: {self.n_rows:,} rows in months {self.months}"
        return "\n".join([summary, *map(str, self.sources)])


def build_bronze(
    spark: SparkSession,
    raw_paths: str | Sequence[str],
    bronze_path: str,
    loaded_at: datetime | None = None,
    notes: Mapping[str, Any] | None = None,
) -> BronzeReport:
    """Overwrite the bronze layer with all rows from `raw_paths`.

    Each path is read with its own schema, so pass exports with different types as separate paths.
    Column names and types from the first path take precedence. Every file's schema is validated
    before any write. The job makes one pass over the raw files regardless of size and shuffles only
    the few rows in rare months. For large files, it first scans pickup times to find those months.
    """
    paths = [raw_paths] if isinstance(raw_paths, str) else raw_paths
    inputs = {path: read_trips(spark, path) for path in paths}
    target_schema = drift.merge_schemas(raw_df.schema for raw_df in inputs.values())

    observations = {path: Observation() for path in inputs}
    source_dfs = []
    for path, raw_df in inputs.items():
        metric_exprs = F.count("*").alias(_ROWS_READ_METRIC), *drift.cast_failure_aggs(
            raw_df.schema, target_schema
        )
        conformed_df = drift.conform_to_schema(
            raw_df.observe(observations[path], *metric_exprs), target_schema
        )
        enriched_df = with_lineage(conformed_df, loaded_at)
        # An Observation only captures its first action, so count months on an unobserved DataFrame.
        source_dfs.append(
            bucket_rare_months(
                enriched_df, drift.conform_to_schema(raw_df, target_schema)
            )
        )

    bronze = MonthlyTable(spark, bronze_path)
    with bronze.change() as txn:
        bronze.stage_whole(txn, union_all(source_dfs))
        bronze.gather_strays(txn)
        txn.notes.update(notes or {})

    source_reports = []
    for path, raw_df in inputs.items():
        metrics = dict(observations[path].get)
        differences = drift.differences(raw_df.schema, target_schema)
        source_reports.append(
            SourceReport(
                path,
                metrics.pop(_ROWS_READ_METRIC),
                raw_df.schema,
                differences,
                metrics,
            )
        )
    report = BronzeReport(source_reports, bronze.months())
    log.info("%s", report)
    return report
