"""Read and write corpus files from within Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import io
import posixpath
import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def write_atomically(path: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so a failed task leaves no partial file at `path`."""
    file_system, resolved_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(resolved_path)
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, buffer_size=2**20) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, resolved_path)


def open_stream(path: str) -> io.BufferedReader:
    """Open a file for sequential reading, decompressing it if its name ends in `.gz`."""
    file_system, resolved_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_stream(resolved_path))


def memory_map_file(path: str) -> pa.Buffer:
    """Return a file's contents. Locally mounted files are memory-mapped, so only accessed pages are read."""
    file_system, resolved_path = _resolve_filesystem(path)
    open_file = (
        pa.memory_map
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file
    )
    with open_file(resolved_path) as file:
        return file.read_buffer()


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path. Spark paths are unescaped, but Arrow needs percent-encoded URIs."""
    return fs.FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a://", "s3://"), safe="/:@")
    )
