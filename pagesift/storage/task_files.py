"""Executor-side I/O for copying and streaming whole files, which Spark has no reader or writer for."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable
from typing import BinaryIO

from pyarrow import fs

_COPY_BUFFER_BYTES = 8 << 20
_READ_AHEAD_BYTES = 4 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI to a PyArrow file system and a path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, base_path = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, base_path.rstrip("/") + path


def list_visible_files(filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """Return the non-hidden files directly in `folder`, or an empty list if it does not exist."""
    entries = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if entry.is_file and not entry.base_name.startswith((".", "_"))
    ]


def open_content(file_row: dict) -> BinaryIO:
    """Open a binary stream over the row's `path` if it has one, otherwise over its inline `file_bytes`."""
    if "path" in file_row:
        filesystem, path = locate(file_row["path"])
        return filesystem.open_input_stream(
            path, compression=None, buffer_size=_READ_AHEAD_BYTES
        )
    return io.BytesIO(file_row["file_bytes"] or b"")


def write_stream_atomically(
    filesystem: fs.FileSystem, path: str, content: BinaryIO
) -> tuple[int, str]:
    """Write a binary stream to `path` using `write_chunks_atomically`."""
    return write_chunks_atomically(
        filesystem, path, iter(lambda: content.read(_COPY_BUFFER_BYTES), b"")
    )


def write_chunks_atomically(
    filesystem: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> tuple[int, str]:
    """Write `chunks` to `path` and return their total size and MD5 checksum.

    Data goes to a temporary file that is renamed on completion, so failed, retried or speculative tasks are safe.
    """
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    checksum = hashlib.md5(usedforsecurity=False)
    size = 0
    filesystem.create_dir(folder)
    sink = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with sink:
            for chunk in chunks:
                sink.write(chunk)
                checksum.update(chunk)
                size += len(chunk)
        filesystem.move(temp_path, path)
    except OSError:
        filesystem.delete_file(temp_path)
        raise
    return size, checksum.hexdigest()
