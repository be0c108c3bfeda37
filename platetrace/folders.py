"""Minimal Hadoop FileSystem wrapper for tables on any storage that Spark supports."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def qualified(self) -> str:
        """The fully qualified URI, for readers other than Spark's built-in ones."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def remove(self) -> None:
        """Recursively delete the directory. Use only on scratch directories created by this run."""
        self._files.delete(self._hadoop_path(self.path), True)

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self / name))

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._hadoop_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self / name), False)
        ) as stream:
            stream.write(text.encode())

    def partition_values(self, *columns: str) -> list[str]:
        """Return the sorted ``a=<value>/b=<value>`` partition paths without the leading ``a=``."""
        pattern = "/".join(f"{column}=*" for column in columns)
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escaped_path}/{pattern}")
        )
        # Concatenate the paths in the JVM, since one Py4J call per path is slow for long lists.
        paths = self._hadoop.fs.FileUtil.stat2Paths(statuses)
        lines = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").splitlines()
        )
        return sorted(line.rpartition(f"/{columns[0]}=")[2] for line in lines)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or subdirectory, failing if the destination already exists."""
        dst_path = self._hadoop_path(self / dst)
        self._files.mkdirs(dst_path.getParent())
        if self.has(dst) or not self._files.rename(
            self._hadoop_path(self / src), dst_path
        ):
            raise OSError(
                f"cannot publish {self / dst}; is another job writing this table?"
            )
