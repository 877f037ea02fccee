"""Readers for raw trip files, and the input table paths used by the built-in queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import REQUIRED_COLUMNS, require_trip_columns
from farelake.sources.location import Location


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read all Parquet files at `path` into one DataFrame, merging their schemas.

    Raises `SchemaError`, naming the file, if any file lacks a required trip column.
    """
    trips_df = spark.read.parquet(path, mergeSchema=True)
    location = Location.of(spark, path)
    if location.is_folder() or not location.exists():
        _validate_file_schemas(_list_files(spark, [path]))
    require_trip_columns(trips_df.columns, path)
    return trips_df


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)


def _validate_file_schemas(files_df: DataFrame) -> None:
    """Validate each file's footer on the executors, since Spark reads missing columns as null."""

    @F.udf(returnType="array<string>", useArrow=False)
    def read_column_names(uri: str) -> list[str]:
        file_system, path = FileSystem.from_uri(
            quote(uri, safe="/:@").replace("s3a:", "s3:", 1)
        )
        partition_columns = [
            part.split("=")[0] for part in path.split("/") if "=" in part
        ]
        data_columns = pq.read_schema(path, filesystem=file_system).names
        return [name.lower() for name in data_columns + partition_columns]

    required = F.lit([name.lower() for name in REQUIRED_COLUMNS])
    columns_df = files_df.select(
        read_column_names.asNondeterministic()("path").alias("columns"), "path"
    )
    invalid_df = columns_df.where(F.size(F.array_except(required, "columns")) > 0)
    if first_invalid := invalid_df.orderBy("path").first():
        require_trip_columns(*first_invalid)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> int:
    """Compute a hash that changes when a file at `paths` is added, removed or rewritten.

    Uses only the file listing; no file is opened.
    """
    files_df = _list_files(spark, paths)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


@dataclass(frozen=True)
class InputPaths:
    """Paths of the input tables in a data directory. Each is a Parquet file or directory."""

    folder: str

    @property
    def raw(self) -> str:
        """Path to the published trip records."""
        return f"{self.folder}/raw_trips.parquet"

    @property
    def feed(self) -> str:
        """Path to the incremental records delivered nightly."""
        return f"{self.folder}/feed_trips.parquet"

    @property
    def reissued(self) -> str:
        """Path to the records republished with corrections."""
        return f"{self.folder}/reissued_trips.parquet"

    @property
    def legacy(self) -> str:
        """Path to the records from an older export with a different schema."""
        return f"{self.folder}/legacy_trips.parquet"

    @property
    def zones(self) -> str:
        """Path to the lookup table of zone names, boroughs and types."""
        return f"{self.folder}/zone_lookup.parquet"
