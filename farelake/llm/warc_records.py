"""Encode WARC records (ISO 28500) and recover all valid records from a possibly corrupt file."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(_BLANK_LINE)
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_CHUNK_BYTES = 1 << 14
_BUFFER_BYTES = 1 << 22


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation. The message names the failed check."""


@dataclass(frozen=True)
class ArchiveEntry:
    """A byte range: a valid record, or a gap if `damage` is set. Header names are lowercase."""

    offset: int
    length: int
    damage: str | None = None
    headers: dict[str, str] = field(default_factory=dict)
    http_headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Encode a record, adding its length and block digest and omitting headers set to None."""
    computed_headers = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    fields = {**headers, **computed_headers}.items()
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in fields if value is not None
    )
    record = b"".join((b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, wbits=_GZIP_FORMAT) if compress else record


class _BufferedSource:
    """Buffered random-access file reader that avoids an I/O request for every small read."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._start = 0
        self._buffer = b""
        self.size = file.size()

    def read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            read_size = min(max(size, _BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : end - self._start]

    def find(self, pattern: re.Pattern[bytes], start: int, stop: int) -> int | None:
        """Return the offset of the first match (up to 16 bytes) from `start` to roughly `stop`."""
        for offset in range(start, min(stop, self.size), _CHUNK_BYTES):
            if match := pattern.search(self.read(offset, _CHUNK_BYTES + 16)):
                return offset + match.start()
        return None


def _parse_header_fields(header: bytes) -> list[tuple[str, str] | None]:
    """Parse the fields after a header's first line, returning None for each malformed line."""
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")[
        1:
    ]
    return [
        match and (match[1].lower(), match[2].strip())
        for match in map(_FIELD_PATTERN.match, lines)
    ]


def _check_digest(expected: str | None, content: bytes, digest_name: str) -> None:
    algorithm, _, value = (expected or "").lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        encodings = digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
        if value.rstrip("=") not in encodings:
            raise CorruptRecordError(f"wrong {digest_name} digest")


def _read_record(source: _BufferedSource, offset: int, max_bytes: int) -> ArchiveEntry:
    if not _VERSION_LINE.match(source.read(offset, 16)):
        raise CorruptRecordError("no version line")
    if (header_end := source.find(_HEADER_END, offset, offset + max_bytes)) is None:
        raise CorruptRecordError("unfinished header")
    fields = _parse_header_fields(source.read(offset, header_end - offset))
    # A truncated header runs into the next record's header, which produces duplicate fields.
    names = [header_field and header_field[0] for header_field in fields]
    if None in names or any(names.count(name) != 1 for name in _REQUIRED_HEADERS):
        raise CorruptRecordError("malformed header")
    headers = dict(fields)
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise CorruptRecordError("malformed length")
    start = header_end + len(_BLANK_LINE)
    size = int(headers["content-length"])
    end = start + size + len(_BLANK_LINE)
    if end > source.size:
        raise CorruptRecordError("truncated record")
    if size > max_bytes:
        raise CorruptRecordError("oversized record")
    content = source.read(start, end - start)
    if not content.endswith(_BLANK_LINE):
        raise CorruptRecordError("wrong length")
    payload, http_headers = content[:size], {}
    _check_digest(headers.get("warc-block-digest"), payload, "block")
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
        http_headers = dict(filter(None, _parse_header_fields(http_header)))
    is_complete = not {"warc-truncated", "warc-segment-number"} & headers.keys()
    if (
        headers["warc-type"] == "response"
        and is_complete
        and "transfer-encoding" not in http_headers
    ):
        _check_digest(headers.get("warc-payload-digest"), payload, "payload")
    return ArchiveEntry(offset, end - offset, None, headers, http_headers, payload)


def _read_member(
    source: _BufferedSource, offset: int, max_bytes: int
) -> list[ArchiveEntry]:
    decompressor, content, end = zlib.decompressobj(_GZIP_FORMAT), bytearray(), offset
    while not decompressor.eof:
        if end == source.size:
            raise CorruptRecordError("truncated gzip member")
        compressed = source.read(end, _CHUNK_BYTES)
        try:
            content += decompressor.decompress(compressed, max_bytes + 1 - len(content))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("oversized gzip member")
        end += len(compressed) - len(decompressor.unused_data)
    if not content:
        raise CorruptRecordError("empty gzip member")
    member_entries = recover_records(pa.BufferReader(content), max_bytes, inflate=False)
    return [
        replace(entry, offset=offset, length=end - offset) for entry in member_entries
    ]


def recover_records(
    file: pa.NativeFile, max_bytes: int, inflate: bool = True
) -> Iterator[ArchiveEntry]:
    """Yield all valid records and the gaps between them, which together cover the entire file.

    After a validation failure, reading resumes at the next gzip member or version line that passes
    all checks. Each gap reports its first error in `damage`. Entries inside a gzip member report
    the member's byte range.
    """
    source = _BufferedSource(file)
    offset = 0
    gap = None
    while offset < source.size:
        try:
            if inflate and source.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                entries = _read_member(source, offset, max_bytes)
            else:
                entries = [_read_record(source, offset, max_bytes)]
        except CorruptRecordError as error:
            gap = gap or ArchiveEntry(offset, 0, str(error))
            offset = (
                source.find(_RESYNC_PATTERN, offset + 1, source.size) or source.size
            )
            continue
        if gap:
            yield replace(gap, length=offset - gap.offset)
        yield from entries
        offset, gap = offset + entries[0].length, None
    if gap:
        yield replace(gap, length=source.size - gap.offset)
