"""Helpers for directory names and small metadata files on any file system the cluster is configured for."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_EMPTY_NAME_PLACEHOLDER = "%"


def escape_name(name: str) -> str:
    """Escape a name taken from the data as a single non-hidden path segment, preventing path traversal."""
    escaped = quote(name, safe="")
    if escaped.startswith((".", "_")):
        return f"%{ord(escaped[0]):02X}{escaped[1:]}"
    return escaped or _EMPTY_NAME_PLACEHOLDER


def unescape_name(segment: str) -> str:
    """Decode a path segment produced by `escape_name`."""
    return "" if segment == _EMPTY_NAME_PLACEHOLDER else unquote(segment)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and qualified path for `path`, using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)


class Folder:
    """Driver-side access to a directory, for listing entries and reading or writing small files."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._path = resolve_hadoop_path(spark, path)
        self.uri: str = self._path.toString()

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def move_to(self, target: Folder) -> None:
        """Move this directory to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.uri} could not be moved to {target.uri}")

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")


class BackupStore:
    """Backups of directories replaced by later runs, stored under `<root>/attic/<kind>/<name>/<time>`.

    A backup may be the only copy of its data, so this class never deletes one. Move it back to restore it.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str):
        self._spark = spark
        self._folder = Folder(spark, f"{root}/attic/{escape_name(kind)}")

    def keep(self, folder: Folder, name: str) -> Folder | None:
        """Move `folder` into the backup store and return its new location, or None if it does not exist."""
        if not folder.exists():
            return None
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        backup = Folder(
            self._spark, f"{self._folder.uri}/{escape_name(name)}/{version}"
        )
        folder.move_to(backup)
        return backup

    def versions(self, name: str) -> list[str]:
        """Return the URIs of all backups stored under `name`."""
        folder = Folder(self._spark, f"{self._folder.uri}/{escape_name(name)}")
        return [f"{folder.uri}/{version}" for version in folder.names()]
