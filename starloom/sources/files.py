"""Hadoop FileSystem helpers for directories on HDFS, object stores or shared disks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """File operations that DataFrame readers and writers lack, relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._file_system.getContentSummary(self._at(name)).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the base names of the files and directories that match a glob pattern."""
        matches = self._file_system.globStatus(self._at(pattern)) or ()
        return [match.getPath().getName() for match in matches]

    def files(self, name: str) -> Iterator[str]:
        """Recursively yield the file paths in a subdirectory, relative to the base directory."""
        for entry in self._file_system.listStatus(self._at(name)):
            path = f"{name}/{entry.getPath().getName()}"
            yield from self.files(path) if entry.isDirectory() else [path]

    def last_name(self, pattern: str) -> str | None:
        """Return the matching base name that sorts last, without fetching the rest from the JVM."""
        matches = self._file_system.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def make(self, name: str = "") -> None:
        """Create a subdirectory, or the base directory, along with any missing parents."""
        self._file_system.mkdirs(self._at(name))

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        self._file_system.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._file_system.delete(self._at(name), True)

    def successive(self, prefix: str) -> Iterator[str]:
        """Yield new uniquely named subdirectories, retaining only the two most recent."""
        names = []
        while True:
            if len(names) == 2:
                self._file_system.delete(self._at(names.pop(0)), True)
            names.append(f"{prefix}-{uuid4().hex}")
            self.make(names[-1])
            yield f"{self.path}/{names[-1]}"

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination already exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._file_system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._file_system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
