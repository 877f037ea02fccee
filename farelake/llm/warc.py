"""WARC archives: a writer that deduplicates payloads and a reader that tolerates corruption."""

import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.arrays import Batches, split_batches
from farelake.llm.files import create_file, open_file
from farelake.llm.tables import (
    KEY_COLUMNS,
    Materializer,
    row_key,
    store,
    task_count,
    workspace,
)
from farelake.llm.warc_records import encode_record, format_sha1_digest, recover_records
from farelake.sources.location import Location

PAGE_ID_HEADER = "Page-ID"
REFERS_TO_HEADER = "Refers-To-Page-ID"

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_STRING_MAP_TYPE = pa.map_(pa.string(), pa.string())
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "headers": _STRING_MAP_TYPE,
        "http_headers": _STRING_MAP_TYPE,
        "payload": pa.binary(),
    }
)
_BATCH_BYTES = 1 << 22
_ENTRY_BYTES = 1 << 10
_BYTES_PER_TASK = 1 << 27
_PAGES_PER_TASK = 2_000_000


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _encode_page(page: dict[str, Any], date: str, compress: bool) -> bytes:
    original_id = page["refers_to"]
    digest = page["digest"]
    payload = page["payload"]
    is_revisit = original_id is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=_URI_PUNCTUATION),
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        PAGE_ID_HEADER: page["page_id"],
        REFERS_TO_HEADER: original_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return encode_record(
        headers, http_header if is_revisit else http_header + payload, compress
    )


def _write_partition(
    batches: Batches, folder: str, date: str, compress: bool, file_bytes: int
) -> Batches:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (_encode_page(page, date, compress) for page in pages)
    for file_index, first_record in enumerate(records):
        name = f"{TaskContext.get().partitionId():06d}-{file_index:04d}.warc{'.gz' * compress}"
        file_stats = {"path": f"{folder}/{name}", "n_records": 0, "n_bytes": 0}
        with create_file(folder, name) as file:
            for record in itertools.chain([first_record], records):
                file_stats["n_records"] += 1
                file_stats["n_bytes"] += file.write(record)
                if file_stats["n_bytes"] >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist([file_stats])


def _find_revisits(
    pages: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return `KEY_COLUMNS` and the original page id (`refers_to`) for each duplicate payload."""
    eligible_pages = pages.where(F.length("payload") >= min_bytes)
    digests = materialize(eligible_pages.select(*KEY_COLUMNS, "page_id", "digest"))
    n_tasks = task_count(pages.sparkSession, digests.count(), _PAGES_PER_TASK)
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")
    )
    # Materialize so that Spark can split the skewed partition when many pages share a payload.
    originals = materialize(
        groups.where((F.col("n") > 1) & F.isnotnull("refers_to")).coalesce(n_tasks)
    )
    revisits = digests.join(originals, "digest").where(
        ~F.equal_null("page_id", "refers_to")
    )
    return revisits.select(*KEY_COLUMNS, "refers_to").distinct()


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to `path` and return a file manifest.

    `path` must be a new or empty directory. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is written as a response and the others as revisits.
    Each record is dated `captured_at` (default: now) and, if compressed, is a separate gzip member.
    A retried task rewrites the same files.

    A null `html` becomes an empty payload, and payloads are never split across records. A null
    `url` becomes `about:blank`, and characters not allowed in a URI are percent-encoded. A page
    with a null id can be a revisit but never its target. Duplicate rows each get a record, and rows
    tied for the smallest id are all responses. Other columns are ignored. An empty table writes no
    archive.
    """
    target = Location.of(pages.sparkSession, path)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    keyed_pages = pages.select(
        *row_key("page_id", "html"),
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    write = partial(
        _write_partition,
        folder=str(target),
        date=date,
        compress=compress,
        file_bytes=file_bytes,
    )
    with workspace(pages.sparkSession) as materialize:
        joined = keyed_pages.join(
            _find_revisits(keyed_pages, min_revisit_bytes, materialize),
            KEY_COLUMNS,
            "left",
        )
        ordered = joined.sortWithinPartitions(*KEY_COLUMNS, "url").drop(*KEY_COLUMNS)
        manifest = store(
            ordered.mapInArrow(write, "path string, n_records long, n_bytes long")
        )
    (target / "_SUCCESS").write_text("")
    return manifest


def _read_entries(path: str, max_record_bytes: int) -> Iterator[dict[str, Any]]:
    with open_file(path) as file:
        yield from (
            {"path": path, **vars(entry)}
            for entry in recover_records(file, max_record_bytes)
        )


def _scan_partition(batches: Batches, max_record_bytes: int) -> Batches:
    paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries, buffered_bytes = [], 0
    for entry in (
        entry for path in paths for entry in _read_entries(path, max_record_bytes)
    ):
        entries.append(entry)
        buffered_bytes += _ENTRY_BYTES + len(entry["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
            entries, buffered_bytes = [], 0
    if entries:
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def scan_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Scan the archives at `path`, assigning every byte to a valid record or a gap (corrupt range).

    Each row has the file's `path`, an `offset` and a `length`. Gaps report the failed check in
    `damage`; records have `headers`, `http_headers` and `payload`. A valid record passes the gzip
    checksum, has a version line and the required headers, and matches its declared length and
    digests. Files may be uncompressed, compressed or mixed, and each is streamed by a single task.
    A record or gzip member larger than `max_record_bytes` is reported as a gap rather than loaded.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    n_files, n_bytes = listing.agg(F.count("*"), F.sum("length")).first()
    n_tasks = max(1, min(n_files, task_count(spark, n_bytes or 0, _BYTES_PER_TASK)))
    scan = partial(_scan_partition, max_record_bytes=max_record_bytes)
    files = listing.select("path").repartition(n_tasks)
    return files.mapInArrow(scan, from_arrow_schema(_ENTRY_SCHEMA))


def quarantine_gaps(entries: DataFrame, log_path: str) -> DataFrame:
    """Append the gaps in `entries` to the Parquet table at `log_path` and return the valid records.

    `entries` is the output of `scan_archives`. It is materialized so that the archives are read
    only once, so drop any unneeded record columns before calling this function.
    """
    entries = store(entries)
    is_gap = F.isnotnull("damage")
    gaps = entries.where(is_gap).select("path", "offset", "length", "damage")
    gaps.write.mode("append").parquet(log_path)
    return entries.where(~is_gap).drop("damage")
