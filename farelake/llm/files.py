"""Executor-side binary file I/O on shared storage."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. `uri` must include a scheme, as in Spark's file listings."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a hidden temp file and rename it on success, so failed tasks expose no partial file."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, f"{path}/{name}")
