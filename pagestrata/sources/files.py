"""Basic file and directory operations on any file system configured for Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        """Return the full URI of an existing path, resolving any mount points."""
        return self._fs.resolvePath(self._path(path)).toUri().toASCIIString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path (scheme and absolute path), as required by the catalog."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        # Format all paths as one "{a,b}" string in the JVM to avoid a Py4J round trip per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(path)
        )
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        if not joined_paths:
            return []
        return sorted(
            f",{joined_paths}".split(
                f",{paths[0].getParent().toString().rstrip('/')}/"
            )[1:]
        )

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(directory))

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Move or rename a file or directory."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._fs.delete(self._path(directory), True)
