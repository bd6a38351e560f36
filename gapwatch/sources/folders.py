"""Path operations on any file system Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession


class Folder:
    """A file or directory path, accessed through the session's Hadoop FileSystem API."""

    def __init__(
        self, jvm: JVMView, files: JavaObject, hadoop_path: JavaObject, path: str
    ) -> None:
        self._jvm = jvm
        self._files = files
        self._location = hadoop_path
        self.path = path

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return cls(spark._jvm, fs, hadoop_path, path)

    def child(self, name: str) -> Folder:
        hadoop_path = self._location.suffix(f"/{name}")
        return Folder(
            self._jvm, self._files, hadoop_path, f"{self.path.rstrip('/')}/{name}"
        )

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._location))

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._files.makeQualified(self._location).depth()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def head(self, length: int) -> bytes:
        """Read up to `length` bytes from the start of this file."""
        with closing(self._files.open(self._location)) as stream:
            return bytes(stream.readNBytes(length))

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        if not self._files.exists(self._location):
            return []
        # Transfer the paths as a single string to avoid several Py4J calls per path.
        statuses = self._files.listStatus(self._location)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def create(self) -> None:
        """Create this directory, raising `FileExistsError` if the path already exists."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)

    def create_for_session(self) -> None:
        """Create this directory and mark it for deletion when the application exits."""
        self.create()
        self._files.deleteOnExit(self._location)

    @contextmanager
    def until_success(self) -> Iterator[Folder]:
        """Create this directory and delete it after the `with` block, unless the block raises."""
        self.create()
        yield self
        self._files.delete(self._location, True)
