"""Folder listing, marker files and renames on the session's configured Hadoop file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's direct children, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        )

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` is a file in this folder, as opposed to a subfolder."""
        return self._file_system.isFile(self._path.suffix(f"/{name}"))

    def create(self) -> None:
        self._file_system.mkdirs(self._path)

    def mark(self, name: str, text: str = "") -> None:
        """Create a small marker file, failing if it already exists. Creation is atomic if the file is empty."""
        with closing(
            self._file_system.create(self._path.suffix(f"/{name}"), False)
        ) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        with closing(self._file_system.open(self._path.suffix(f"/{name}"))) as file:
            return bytes(file.readAllBytes()).decode()

    def rename(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"{self.path} could not be renamed to {target.path}")

    def move_file(self, name: str, target: Folder) -> None:
        """Move a file to an existing folder. Do nothing if a concurrent caller has already moved it there."""
        if not self._file_system.rename(
            self._path.suffix(f"/{name}"), target._path.suffix(f"/{name}")
        ):
            if self.has_file(name) or not target.has_file(name):
                raise OSError(
                    f"{name} could not be moved from {self.path} to {target.path}"
                )


class TemporaryFolder(Folder):
    """A uniquely named folder that is created on construction and deleted no later than application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
