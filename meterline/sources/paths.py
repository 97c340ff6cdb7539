"""Paths on any file system Spark is configured for: HDFS, an object store or a local disk."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible to all nodes. Intended for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as required by a catalog."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on a path the caller has just created."""
        self._file_system.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create the file atomically by writing a hidden temporary file and renaming it."""
        temp_path = SharedPath(
            self._spark, f"{self._text.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)
