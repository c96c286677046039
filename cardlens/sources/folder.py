"""I/O for small text files on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def list(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it is missing."""
        path = self._to_path(self._root, name)
        if not self._files.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(path)
        )

    def last(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, or ``None`` if none match."""
        matches = self._files.globStatus(self._to_path(self._root, pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, name: str) -> int:
        """Return the total size in bytes of the files in a subdirectory."""
        return self._files.getContentSummary(
            self._to_path(self._root, name)
        ).getLength()

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._files.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._root, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        path = self._to_path(self._root, name)
        if self._files.exists(path) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"{path.toString()} was written by another job")
