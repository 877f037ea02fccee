"""Writing WARC archives and recovering records from corrupt ones. All corruption is synthetic."""

import gzip
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelake.llm import warc
from farelake.llm.warc_records import ArchiveEntry, encode_record, recover_records
from tests.faults import inject_task_failures
from tests.llm.corpus import generate_text

PAYLOADS = [
    f"{generate_text(seed, 30)} WARC/1.1\r\n\r\n".encode() + b"\x1f\x8b\x08"
    for seed in range(6)
]


def records(compress: bool) -> list[bytes]:
    headers = {"WARC-Type": "resource", "WARC-Date": "2024-01-01T00:00:00Z"}
    return [
        encode_record({**headers, "WARC-Record-ID": f"<urn:x:{i}>"}, payload, compress)
        for i, payload in enumerate(PAYLOADS)
    ]


def scan(data: bytes, max_bytes: int = 1 << 20) -> list[ArchiveEntry]:
    return list(recover_records(pa.BufferReader(data), max_bytes))


@settings(deadline=None, max_examples=400)
@given(st.booleans(), st.floats(0, 1), st.integers(0, 400), st.binary(max_size=40))
def test_recovers_all_records_outside_corrupted_range(
    compress, relative_offset, n_deleted, garbage
):
    intact = records(compress)
    archive = b"".join(intact)
    ends = list(accumulate(map(len, intact)))
    offset = int(relative_offset * len(archive))
    corrupted = archive[:offset] + garbage + archive[offset + n_deleted :]
    entries = scan(corrupted)
    recovered = {entry.payload for entry in entries if not entry.damage}
    intact_flags = (
        end <= offset or start >= offset + n_deleted
        for start, end in zip([0, *ends], ends)
    )
    assert (
        {payload for payload, is_intact in zip(PAYLOADS, intact_flags) if is_intact}
        <= recovered
        <= set(PAYLOADS)
    )
    boundaries = [0, *accumulate(entry.length for entry in entries)]
    assert [entry.offset for entry in entries] + [len(corrupted)] == boundaries


@pytest.mark.parametrize(
    "old, new, reason",
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date", b"WARC-Type", "malformed header"),
        (b"Content-Length: ", b"Content-Length: -", "malformed length"),
        (b"Content-Length: ", b"Content-Length: 99", "truncated record"),
        (b"Content-Length: 1", b"Content-Length: ", "wrong length"),
        (b" w", b" v", "wrong block digest"),
    ],
)
def test_gap_reports_validation_failure_reason(old, new, reason):
    first, second, third = records(False)[:3]
    corrupted = second.replace(old, new, 1)
    before, gap, after = scan(first + corrupted + third)
    assert gap == ArchiveEntry(len(first), len(corrupted), reason)
    assert (before.payload, after.payload) == (PAYLOADS[0], PAYLOADS[2])


def test_scan_handles_mixed_compression_oversized_members_and_empty_archives():
    plain, compressed = records(False), records(True)
    mixed = plain[0] + compressed[1] + gzip.compress(b"".join(plain[2:]))
    assert [entry.payload for entry in scan(mixed)] == PAYLOADS
    assert [entry.damage for entry in scan(mixed, 500)] == [
        None,
        None,
        "oversized gzip member",
    ]
    assert scan(b"") == []


@pytest.mark.parametrize("compress", [True, False])
def test_archives_round_trip_and_gaps_are_quarantined(spark, table, tmp_path, compress):
    html = {i: "tiny" if i < 3 else generate_text(i % 20, 200) for i in range(30)}
    pages = table(
        "pages", [(i, f"https://example.org/{i}", text) for i, text in html.items()]
    )
    archive_dir = str(tmp_path / "my crawl")
    quarantine_dir = str(tmp_path / "gaps")
    options = {"min_revisit_bytes": 10, "compress": compress, "file_bytes": 4_000}
    files = warc.write_archives(
        inject_task_failures(pages), archive_dir, **options
    ).collect()
    assert len(files) > 3 and sum(file.n_records for file in files) == len(html)

    intact = warc.scan_archives(spark, archive_dir).collect()
    by_id = {row.headers["warc-record-id"]: row for row in intact}
    for row in intact:
        page_id = int(row.headers["page-id"])
        assert row.headers["warc-type"] == ("revisit" if page_id >= 23 else "response")
        assert (
            by_id.get(row.headers.get("warc-refers-to"), row).payload.decode()
            == html[page_id]
        )

    target_record = next(
        row for row in intact if row.offset == 0 and len(row.payload) > 100
    )
    file = Path(target_record.path.removeprefix("file:"))
    content = bytearray(file.read_bytes())
    content[target_record.length - 30] ^= 1
    file.write_bytes(content)
    assert (
        warc.quarantine_gaps(
            warc.scan_archives(spark, archive_dir), quarantine_dir
        ).count()
        == len(html) - 1
    )
    assert [gap[:3] for gap in spark.read.parquet(quarantine_dir).collect()] == [
        target_record[:3]
    ]
