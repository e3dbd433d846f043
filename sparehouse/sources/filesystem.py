"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, fetched from the JVM in bulk, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def has_matches(self) -> bool:
        """Return whether the path, treated as a glob pattern, has any matches."""
        return bool(self._files.globStatus(self._path))

    def total_bytes(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def create_file(self, content: str | bytes = "") -> None:
        """Create a small file with the given content. Fails if the file already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def create_temporary_folder(self) -> Callable[[], bool]:
        """Create a folder that is deleted on application exit. Raises `FileExistsError` if the path exists.

        Returns a cleanup function that deletes it earlier. Only folders created here can be deleted via this class.
        """
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        return lambda: self._files.delete(self._path, True)
