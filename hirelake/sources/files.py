"""Helpers for folders and small metadata files on any file system in the cluster's Hadoop configuration."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxFileAge="365000d", maxFilesPerTrigger=files_per_batch
    )


class Folder:
    """A folder that may not exist yet. File names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, with scheme and authority, which resolves to the same folder in every process."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path(self.path))

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path(self.path))

    def subfolders(self) -> list[str]:
        statuses = self._files.globStatus(self._child("*")) or []
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def holds(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._child(pattern)))

    def find(self, pattern: str) -> dict[str, float]:
        """Map the relative paths matching a glob to their modification times in epoch seconds, sorted by path."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._child(pattern)) or []
        mtimes = {
            status.getPath().toString(): status.getModificationTime() / 1000
            for status in statuses
        }
        return {
            "/".join(path.split("/")[-depth:]): mtimes[path] for path in sorted(mtimes)
        }

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(self._child(name)) or not self._files.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_marker(self) -> "Marker":
        return Marker(self._files, self._child(uuid4().hex))

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Like ``create_temporary``, but delete the subfolder when the context exits."""
        path = self.create_temporary(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class Marker:
    """An empty, uniquely named marker file that only its creator renews and removes."""

    def __init__(self, fs, path):
        self._files, self._path = fs, path
        self.name = path.getName()
        self.renew()

    def renew(self) -> None:
        self._files.create(self._path, True).close()

    def remove(self) -> None:
        self._files.delete(self._path, False)
