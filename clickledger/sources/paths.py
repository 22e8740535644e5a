"""File utilities for any file system that Spark can access."""

import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SharedPath:
    """A path or URI accessed through the Hadoop FileSystem API using the session's configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, with scheme and authority, so it resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def contains(self, uri: str) -> bool:
        """Return whether the file at the fully qualified `uri` is under this directory."""
        dir_parts = urlsplit(self.qualified())
        file_parts = urlsplit(uri)
        return dir_parts[:2] == file_parts[:2] and unquote(file_parts.path).startswith(
            f"{unquote(dir_parts.path)}/"
        )

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, if any, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write. The file must not already exist."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.uri)

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def _matches(self, pattern: str):
        fs, path = (self / pattern)._resolve()
        return fs.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
