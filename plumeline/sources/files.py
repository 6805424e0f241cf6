"""File operations that Spark's readers and writers don't provide, for any Hadoop file system."""

import functools
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a Spark-compatible path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        return (
            sorted(status.getPath().getName() for status in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.draft")
        fs, path = temp_file._resolve()
        stream = fs.create(path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


class ManagedFolder(Location):
    """A uniquely named directory created by the current run. A run may delete only these directories."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, (parent / uuid.uuid4().hex).path)
        self.make_folder()

    def discard(self, first: str) -> None:
        """Delete the directory, starting with ``first``, the file that marks its contents as valid."""
        fs, path = self._resolve()
        fs.delete((self / first)._resolve()[1], False)
        fs.delete(path, True)


@functools.lru_cache(maxsize=8)
def _get_hadoop_handles(spark: SparkSession):
    """Return Hadoop's ``Path`` class and the session's Hadoop configuration. Cached because both are slow to fetch."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )
