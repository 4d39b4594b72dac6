"""File system operations that Spark's readers and writers lack, for any Hadoop-compatible path."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Storage errors propagate and are never treated as a missing path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def entries(self) -> dict[str, int]:
        """Map the name of each entry visible to Spark to its modification time."""
        return {name: status.getModificationTime() for name, status in self._visible()}

    def holds_data(self) -> bool:
        """Return whether the folder has a visible entry, stopping at the first one."""
        return any(self._visible())

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values from the ``column=value`` subfolders."""
        prefix = f"{column}="
        return sorted(
            name.removeprefix(prefix)
            for name, _ in self._visible()
            if name.startswith(prefix)
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target``, which must not exist."""
        fs, path = self._open()
        if target.exists():
            raise FileExistsError(target.path)
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def _visible(self) -> Iterator[tuple[str, JavaObject]]:
        fs, path = self._open()
        try:
            statuses = fs.listStatus(path)
        except Py4JJavaError as error:
            if is_instance_of(
                self.spark.sparkContext._gateway,
                error.java_exception,
                "java.io.FileNotFoundException",
            ):
                return
            raise
        for status in statuses:
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status

    def _open(self) -> tuple[JavaObject, JavaObject]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class StagingFolder(Folder):
    """A uniquely named subfolder owned by the current run, and therefore the only kind that is safe to delete."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
