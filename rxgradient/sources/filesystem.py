"""Hadoop FileSystem wrapper for file operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class FileSystem:
    """Inspects paths and creates marker files. Never deletes or moves anything."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._storage = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._storage.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return ``path`` qualified with its scheme and host, so it resolves the same on every node."""
        return self._storage.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._storage.isDirectory(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._storage.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._storage.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file and any parent directories, unless the file already exists."""
        self._storage.createNewFile(self._path(path))
