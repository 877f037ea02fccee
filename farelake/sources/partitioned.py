"""Parquet tables partitioned by a string column, with partition-level and file-level overwrites."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Mapping
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.schema import quoted
from farelake.sources.drift import conform_to_schema, merge_schemas
from farelake.sources.location import StorageUsage
from farelake.sources.store import (
    STAGING_DIR,
    STATE_DIR,
    Transaction,
    TransactionalStore,
    IncompleteCommitError,
    write_parquet,
)

PARTITION_DATE = "filed_on"
STORED_FILE = "stored_file"

# A partition is considered rare if it holds less than this fraction of the rows in a write.
RARE_PARTITION_RATIO = 0.01

# Partitions with at most this many files are not worth compacting.
_FEW_FILES = 3

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PLACEHOLDER = "placeholder_files"

PartitionValues = Iterable[str | None]


class PartitionedTable(TransactionalStore):
    """A table partitioned by `column`. Each write method is a single atomic transaction.

    Rows are written without a shuffle, because repartitioning by the column would send each
    partition to a single task. The schema is stored in the table metadata, so reads do not scan
    file footers, and files written before a column was added return null for it.
    """

    column: ClassVar[str]

    @classmethod
    def folder(cls, value: str | None) -> str:
        """Return the directory name of a partition. Null maps to the Hive default partition."""
        return f"{cls.column}={_NULL_PARTITION if value is None else value}"

    @classmethod
    def among(cls, values: PartitionValues) -> Column:
        """Build a filter on the given partition values that Spark can use for partition pruning."""
        values = list(values)
        in_values = F.col(cls.column).isin(
            [value for value in values if value is not None]
        )
        return in_values | F.col(cls.column).isNull() if None in values else in_values

    def partitions(self) -> list[str | None]:
        """List the existing partition values in order."""
        values = [name.removeprefix(self.folder("")) for name in self._folders()]
        return [None if value == _NULL_PARTITION else value for value in values]

    def usage(self, value: str | None) -> StorageUsage:
        """Return the count and total size of a partition's data files."""
        return (self.root / self.folder(value)).usage()

    def schema(self) -> StructType | None:
        """Return the table's schema, or `None` if nothing was ever written.

        A table written by another Spark job has no metadata and is accepted if that job finished.
        """
        schema_json = self.notes().get("schema")
        if schema_json:
            return StructType.fromJson(schema_json)
        if not self.partitions():
            return None
        if not (self.root / "_SUCCESS").exists():
            raise IncompleteCommitError(
                f"the job that wrote {self.path} did not finish; rebuild it"
            )
        return self.spark.read.parquet(self.path).schema

    def read(self, values: PartitionValues | None = None) -> DataFrame:
        """Read the whole table, or list and read only the given partitions."""
        if values is None:
            return self._scan([""])
        values = list(values)
        existing_dirs = set(self._folders()).intersection(map(self.folder, values))
        return self._scan(existing_dirs).where(self.among(values))

    def read_with_files(self, values: PartitionValues | None = None) -> DataFrame:
        """Like `read`, but add each row's relative file path as `stored_file`."""
        value = F.coalesce(self.column, F.lit(_NULL_PARTITION))
        file_path = F.concat(
            F.lit(self.folder("")), value, F.lit("/"), "_metadata.file_name"
        )
        return self.read(values).withColumn(STORED_FILE, file_path)

    def read_files(self, files: Collection[str]) -> DataFrame:
        """Read all rows from the given `stored_file` paths."""
        return self._scan(files)

    def replace(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with `df`, discarding the old schema, metadata and state tables."""
        with self.change() as txn:
            self.stage_whole(txn, df)
            txn.notes.update(notes or {})

    def replace_partitions(
        self,
        df: DataFrame,
        values: PartitionValues,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`. Any that receive no new rows end up empty."""
        with self.change() as txn:
            txn.notes.update(notes or {})
            self.stage(txn, df, values)

    def replace_files(
        self,
        df: DataFrame,
        files: Iterable[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Replace the given `stored_file` paths with `df`, leaving all other files untouched."""
        files = set(files)
        with self.change() as txn:
            txn.notes.update(notes or {})
            for folder in {file.split("/")[0] for file in files}:
                existing_files = {
                    f"{folder}/{name}" for name in (self.root / folder).names()
                }
                if existing_files <= files:
                    txn.replaces.add(folder)
                else:
                    txn.removes.update(existing_files & files)
            self.stage(txn, df)

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append `df` as new files, leaving existing files untouched."""
        self.replace_partitions(df, [], notes)

    def stage_whole(self, txn: Transaction, df: DataFrame) -> None:
        """Stage `df` in an open transaction as a full overwrite of the table."""
        txn.replaces.update(
            self._folders(), txn.notes.get(_PLACEHOLDER, []), [STATE_DIR]
        )
        txn.notes.clear()
        self._stage_files(txn, df)

    def stage(
        self, txn: Transaction, df: DataFrame, overwrite_values: PartitionValues = ()
    ) -> None:
        """Stage `df` in an open transaction, cast to the table's existing column types."""
        table_schema = self.schema()
        if table_schema is not None:
            df = conform_to_schema(df, merge_schemas([table_schema, df.schema]))
        txn.replaces.update(
            map(self.folder, overwrite_values), txn.notes.pop(_PLACEHOLDER, [])
        )
        self._stage_files(txn, df)

    def gather_strays(self, txn: Transaction) -> None:
        """Compact the small files in a transaction's rare partitions before it commits.

        Faulty clocks leave every task with a few rows from outlier months, and each task writes
        one file per month. Only those few rows are reread and shuffled.
        """
        staged = type(self)(self.spark, txn.path)
        fragmented = [
            value
            for value in staged.partitions()
            if staged.usage(value).files > _FEW_FILES
        ]
        if not fragmented:
            return
        reader = self.spark.read.schema(StructType.fromJson(txn.notes["schema"]))
        counts = dict(
            reader.parquet(staged.path).groupBy(self.column).count().collect()
        )
        rare_values = [
            value
            for value in fragmented
            if counts[value] < RARE_PARTITION_RATIO * sum(counts.values())
        ]
        if rare_values:
            self._refile(txn, rare_values, F.col(self.column))

    def _refile(
        self, txn: Transaction, values: PartitionValues, partition_expr: Column
    ) -> None:
        """Shuffle and rewrite the given staged partitions, partitioned by `partition_expr`."""
        staged = type(self)(self.spark, txn.path)
        reader = self.spark.read.schema(StructType.fromJson(txn.notes["schema"]))
        temp_dir = (self.root / STAGING_DIR).new_folder(uuid.uuid4().hex)
        try:
            for folder in map(self.folder, values):
                (staged.root / folder).move_to(temp_dir / folder)
            df = reader.parquet(str(temp_dir)).withColumn(self.column, partition_expr)
            write_parquet(df.hint("rebalance", self.column), txn.path, self.column)
        finally:
            temp_dir.delete()

    def _scan(self, relative_paths: Collection[str]) -> DataFrame:
        """Read the given directories or files, relative to the table root."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no table is stored at {self.path}")
        paths = [f"{self.path}/{entry}" for entry in sorted(relative_paths)]
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*map(quoted, schema.names))

    def _stage_files(self, txn: Transaction, df: DataFrame) -> None:
        write_parquet(df, txn.path, self.column)
        txn.notes["schema"] = df.schema.jsonValue()
        staged = type(self)(self.spark, txn.path)
        if not staged.partitions() and txn.replaces.issuperset(self._folders()):
            # An empty partitioned write produces no files, so other tools could not read the table.
            write_parquet(df.limit(0), txn.path)
            names = staged.root.names()
            txn.notes[_PLACEHOLDER] = [
                name for name in names if name.endswith(".parquet")
            ]

    def _folders(self) -> list[str]:
        return [name for name in self.root.names() if name.startswith(self.folder(""))]


class DailyTable(PartitionedTable):
    """A table partitioned by the `filed_on` date, for jobs that update a few dates at a time."""

    column = PARTITION_DATE

    def _stage_files(self, txn: Transaction, df: DataFrame) -> None:
        # Rebalance because the upstream aggregation spreads every date across all tasks.
        super()._stage_files(txn, df.hint("rebalance", PARTITION_DATE))


def date_partition_value(timestamp: Column | str) -> Column:
    """Convert a timestamp to a date string, aliased as the `DailyTable` partition column."""
    return F.to_date(timestamp).cast("string").alias(PARTITION_DATE)


def count_rows_per_file(df: DataFrame) -> dict[str, int]:
    """Count the rows per file in a DataFrame derived from `read_with_files`."""
    return dict(df.groupBy(STORED_FILE).count().collect())
