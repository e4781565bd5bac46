"""File system operations that DataFrame readers and writers do not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFiles:
    """Small-file I/O and directory operations on the Hadoop file system containing ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read(self, path: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        stream = self._system.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(f"{path}.draft", path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def qualified(self, path: str) -> str:
        """Return the fully qualified absolute path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Callers must only pass directories they just created."""
        self._system.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(directory))
