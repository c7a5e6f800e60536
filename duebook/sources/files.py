"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A handle to a directory that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, as reported by Spark's readers."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def new_subfolder(self) -> tuple[str, str]:
        """Return a unique subdirectory name and its path."""
        name = f"data-{uuid.uuid4().hex}"
        return name, f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of ``name``, or of the whole directory by default. Supports glob patterns."""
        statuses = self._fs.globStatus(self._child(name)) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.pending-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not exist."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")
