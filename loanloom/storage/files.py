"""Basic file operations on any Hadoop-compatible file system."""

from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the session's Hadoop file system. Methods take paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def path(self, name: str) -> str:
        """Return the full path of `name` under the root."""
        return f"{self.root}/{name}"

    def qualified_path(self, name: str) -> str:
        """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._hadoop_path(name))

    def is_file(self, name: str) -> bool:
        """Return whether `name` is a regular file."""
        return self._file_system.isFile(self._hadoop_path(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._file_system.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(new_name):
            raise FileExistsError(self.path(new_name))
        if not self._file_system.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise OSError(f"cannot rename {self.path(name)} to {self.path(new_name)}")

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers must only pass paths they generated and wrote in this run."""
        self._file_system.delete(self._hadoop_path(name), True)

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._path_class(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))
