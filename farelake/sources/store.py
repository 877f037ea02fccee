"""Atomic commits to a directory of Parquet files.

Spark's overwrite mode deletes before it writes, and its append mode is not idempotent on retry.
Jobs that update a layer in place need stronger guarantees, so they write to a hidden staging
directory and then commit the result with a few renames:

1. Spark writes the new files under `_staging/<id>/`. A failure here leaves the table unchanged.
2. `_pending.json` is created, listing the staging directory and the entries it supersedes. This is
   the commit point: if the job fails afterwards, the next writer completes the commit.
3. Superseded entries move to `_replaced/<id>/` and the staged ones take their place.

The result is plain Parquet that any tool can read. Superseded files are archived, never deleted, so
a bad run can be rolled back; expire `_replaced/` and `_staging/` with storage retention policies.
Assumes a single writer at a time and a file system with atomic renames.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from farelake.session import SPARK_CONF
from farelake.sources.location import Location
from farelake.sources.splits import SPLIT_SIZE_CONF, small_split_bytes

log = logging.getLogger(__name__)

METADATA_FILE = "_notes.json"
PENDING_FILE = "_pending.json"
STAGING_DIR = "_staging"
REPLACED_DIR = "_replaced"

# Holds state tables associated with the data, such as the log of loaded deliveries.
STATE_DIR = "_state"

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_SAVED_CONFS: WeakKeyDictionary[SparkSession, list[dict[str, str]]] = (
    WeakKeyDictionary()
)
_LOCK = threading.Lock()

# Renames are I/O-bound. Threads are reused because each holds a JVM connection.
_RENAME_POOL = ThreadPoolExecutor(16, "renames")


def write_parquet(
    rows: DataFrame, path: str, *partition_by: str, marker: bool = True
) -> None:
    """Append `rows` to `path` as Snappy Parquet, with or without Spark's `_SUCCESS` marker."""
    writer = rows.write.mode("append").option(_SUCCESS_MARKER_OPTION, marker)
    with _concurrent_writer_conf(rows.sparkSession) if partition_by else nullcontext():
        writer.parquet(path, partitionBy=list(partition_by), compression="snappy")


def open_file_limit(spark: SparkSession) -> int:
    """Return the number of open writers at which a `write_parquet` task falls back to sorting."""
    session_limit = int(spark.conf.get(_MAX_WRITERS_CONF))
    return session_limit if session_limit > 0 else int(SPARK_CONF[_MAX_WRITERS_CONF])


@contextmanager
def _concurrent_writer_conf(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers and small splits. The last thread to exit restores the config.

    By default a task buffers and sorts all its rows before writing. With concurrent writers it
    sorts only the rows remaining once it hits the open file limit. A caller's own limit is kept.
    A few rows with outlier dates can exhaust any limit, so the split size bounds that sort.
    """
    with _LOCK:
        previous_conf = {
            key: spark.conf.get(key) for key in (_MAX_WRITERS_CONF, SPLIT_SIZE_CONF)
        }
        _SAVED_CONFS.setdefault(spark, []).append(previous_conf)
        spark.conf.set(SPLIT_SIZE_CONF, small_split_bytes(spark))
        spark.conf.set(_MAX_WRITERS_CONF, open_file_limit(spark))
    try:
        yield
    finally:
        with _LOCK:
            for key, value in _SAVED_CONFS[spark].pop().items():
                spark.conf.set(key, value)


class IncompleteCommitError(RuntimeError):
    """Raised when a directory is read while a commit is only partially applied."""


class ConcurrentCommitError(RuntimeError):
    """Raised when a transaction is aborted because another one committed while it was open."""


@dataclass
class Transaction:
    """An open transaction.

    Write new files under `path`, laid out as they should appear in the store. Add the names of
    the top-level entries they supersede to `replaces`, and the paths of individual superseded files
    to `removes`; staged directories that replace nothing are merged into the existing ones. `notes`
    is metadata committed together with the files. Set `same_rows` if only the layout changes.
    """

    path: str
    notes: dict[str, Any]
    replaces: set[str] = field(default_factory=set)
    removes: set[str] = field(default_factory=set)
    same_rows: bool = False


class TransactionalStore:
    """A directory that is modified only through transactions opened with `change`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location.of(spark, path)
        self.path = str(self.root)

    def require_settled(self) -> None:
        """Raise `IncompleteCommitError` if a commit is pending, to prevent inconsistent reads."""
        if (self.root / PENDING_FILE).exists():
            raise IncompleteCommitError(
                f"a change to {self.path} is not complete; if its job has stopped, run it again"
            )

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        self.require_settled()
        metadata_file = self.root / METADATA_FILE
        return json.loads(metadata_file.read_text()) if metadata_file.exists() else {}

    def version(self) -> str | None:
        """Return the ID of the latest commit."""
        return self.notes().get("version")

    def content_version(self) -> str | None:
        """Return the ID of the latest commit that may have modified rows."""
        return self.notes().get("content_version")

    def recover(self) -> None:
        """Complete an interrupted commit, if any. Writers call this first."""
        if (self.root / PENDING_FILE).exists():
            log.warning("completing an interrupted change of %s", self.path)
            self._publish()

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit its staged files if the `with` block succeeds."""
        self.recover()
        base_version = self.version()
        txn_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        staging = (self.root / STAGING_DIR).new_folder(txn_id)
        try:
            txn = Transaction(str(staging), self.notes())
            yield txn
            if self.version() != base_version:
                raise ConcurrentCommitError(
                    f"another job changed {self.path} meanwhile; run again"
                )
            if not txn.same_rows:
                txn.notes["content_version"] = txn_id
            (staging / METADATA_FILE).write_text(
                json.dumps({**txn.notes, "version": txn_id})
            )
            replaces = sorted(
                {*txn.replaces, METADATA_FILE}.intersection(self.root.names())
            )
            manifest = {"id": txn_id, "staged": staging.names(), "replaces": replaces}
            (staging / PENDING_FILE).write_text(
                json.dumps({**manifest, "removes": [*txn.removes]})
            )
        except BaseException:
            staging.delete()
            raise
        (staging / PENDING_FILE).move_to(self.root / PENDING_FILE)
        self._publish()
        staging.delete()

    def _publish(self) -> None:
        """Apply the pending commit's renames. Safe to retry after a failure in any of them."""
        manifest = json.loads((self.root / PENDING_FILE).read_text())
        staging, archive = (
            self.root / folder / manifest["id"]
            for folder in (STAGING_DIR, REPLACED_DIR)
        )
        if not staging.exists():
            raise IncompleteCommitError(
                f"a change to {self.path} is pending, but {staging} is gone"
            )
        already_published = set(manifest["staged"]) - set(staging.names())

        def archive_entry(name: str) -> None:
            if name not in already_published and (self.root / name).exists():
                (self.root / name).move_to(archive / name)

        _rename_in_parallel(archive_entry, manifest["replaces"] + manifest["removes"])
        _rename_in_parallel(
            lambda move: Location.move_to(*move),
            list(_plan_merge_renames(staging, self.root)),
        )
        (self.root / PENDING_FILE).move_to(archive / "_change.json")


def _rename_in_parallel(rename: Callable[[Any], None], items: list) -> None:
    """Run independent renames in parallel, waiting for all of them before returning or raising."""
    for future in wait([_RENAME_POOL.submit(rename, item) for item in items]).done:
        future.result()


def _plan_merge_renames(
    source: Location, target: Location
) -> Iterator[tuple[Location, Location]]:
    """Yield the renames needed to recursively merge `source` into `target`.

    Spark gives every data file a unique name, so a file present in both can only be a marker.
    """
    for name in source.names():
        source_entry = source / name
        target_entry = target / name
        if name.endswith(".parquet") or not target_entry.exists():
            yield source_entry, target_entry
        elif source_entry.is_folder():
            yield from _plan_merge_renames(source_entry, target_entry)
