"""Path utilities for any file system Spark supports: local disk, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_WRITE_CHUNK_BYTES = 4 * 1024 * 1024


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def children(self) -> list["Location"]:
        return [self / name for name in self.names()]

    def move_into(self, target_dir: "Location") -> None:
        """Move this file into `target_dir`, failing if the destination file already exists."""
        target = target_dir / self.name
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} into {target_dir.path}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small control file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small control file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
                stream.write(content[offset : offset + _WRITE_CHUNK_BYTES])
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(
        self, prefix: str, keep_on_error: bool = False
    ) -> Iterator["Location"]:
        """Yield a uniquely named subdirectory and delete it on exit. No other path is ever deleted."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        succeeded = False
        try:
            yield temp_dir
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._system.delete(temp_dir._path, True)
