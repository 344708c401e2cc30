"""File utilities for any file system accessible to the Spark session."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# The JVM splits larger responses into multiple packets, causing a TCP delay of about 40 ms.
_READ_BYTES = 4096


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._system.getFileStatus(self._path).isDirectory()

    def names(self, pattern: str = "*", last_n: int | None = None) -> list[str]:
        """List the sorted entry names matching a glob, optionally limited to the ``last_n``."""
        escaped_dir = escape_glob(self.path)
        entries = (
            self._system.globStatus(
                Location(self.spark, f"{escaped_dir}/{pattern}")._path
            )
            or []
        )
        indices = range(len(entries))[-last_n:] if last_n else range(len(entries))
        return [entries[index].getPath().getName() for index in indices]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in milliseconds since the epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller has just written."""
        self._system.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._system.open(self._path)
        try:
            return b"".join(iter(lambda: stream.readNBytes(_READ_BYTES), b"")).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` rather than overwriting."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._link_to(temp_file):
            temp_file.remove()
        elif self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def _link_to(self, target: Location) -> bool:
        """Hard-link this path to ``target``. Return False if it exists or links are unsupported.

        On a local or mounted disk, a rename overwrites an existing file, whereas a link fails.
        """
        if self._system.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                target.uri().removeprefix("file:"), self.uri().removeprefix("file:")
            )
        except OSError:
            return False
        return True
