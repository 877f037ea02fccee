"""A directory of small unpartitioned tables accessed by name, used for the gold layer."""

import time
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from farelake.concurrency import run_in_parallel
from farelake.sources.scratch import checkpoint
from farelake.sources.store import (
    TransactionalStore,
    IncompleteCommitError,
    write_parquet,
)

_POLL_SECONDS = 0.2


class TableUnavailableError(RuntimeError):
    """Raised when a named table is missing or cannot be read."""


class NamedTables(TransactionalStore):
    """A store with one Parquet directory per table. One transaction can replace several tables."""

    def load(self, name: str) -> DataFrame:
        """Load table `name`. Raise `TableUnavailableError` if it is missing or is not Parquet."""
        self.require_settled()
        if not (self.root / name).exists():
            raise TableUnavailableError(f"table {name} is missing from {self.path}")
        try:
            return self.spark.read.parquet(f"{self.path}/{name}")
        except (PySparkException, Py4JJavaError) as error:
            raise TableUnavailableError(
                f"table {name} in {self.path} cannot be read"
            ) from error

    def replace(self, name: str, df: DataFrame) -> None:
        """Create or overwrite table `name` with `df`."""
        with self.change() as txn:
            txn.replaces.add(name)
            write_parquet(df, f"{txn.path}/{name}")

    def load_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Load the given tables in parallel and return them keyed by name."""
        names = list(names)
        return dict(
            zip(names, run_in_parallel(self.spark, self.load, names), strict=True)
        )

    def snapshot(
        self, names: Iterable[str], patience_seconds: float = 120
    ) -> dict[str, DataFrame]:
        """Checkpoint the tables at a single version so they stay readable during concurrent writes.

        Waits for any in-progress commit, and retries if another commit occurs during the read.
        """
        names = list(names)
        deadline = time.monotonic() + patience_seconds
        while True:
            if start_version := self._settled_version():
                try:
                    snapshots = run_in_parallel(
                        self.spark, lambda name: checkpoint(self.load(name)), names
                    )
                except IncompleteCommitError:
                    continue
                except (TableUnavailableError, PySparkException, Py4JJavaError):
                    if self._settled_version() == start_version:
                        raise
                else:
                    if self._settled_version() == start_version:
                        return dict(zip(names, snapshots, strict=True))
            if time.monotonic() > deadline:
                raise IncompleteCommitError(
                    f"{self.path} did not settle; if its job stopped, rerun it"
                )
            time.sleep(_POLL_SECONDS)

    def _settled_version(self) -> str | None:
        """Return the committed version, or `None` while a commit is in progress."""
        try:
            return self.version() or "unversioned"
        except (IncompleteCommitError, Py4JJavaError):
            return None
