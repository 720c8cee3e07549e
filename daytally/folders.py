"""Directory helpers for Hadoop-compatible file systems, including shared scratch space."""

import atexit
import json
import secrets
import shutil
import tempfile
from functools import cached_property

from pyspark.sql import SparkSession

from daytally.errors import InvalidArgumentError
from daytally.session import is_local


class Folder:
    """Lists a directory and stores small JSON metadata records in it. Never handles row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(name))

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path())

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path())
        )
        return sorted(name for name in names if not name.startswith("."))

    def names_like(self, pattern: str) -> list[str]:
        """Return the sorted names of entries that match a glob pattern, including hidden ones."""
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.globStatus(self._hadoop_path(pattern))
        )

    def count_like(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self._file_system.globStatus(self._hadoop_path(pattern)))

    def partition_names(self) -> list[str]:
        """Return the names of the Hive-style `column=value` partition directories."""
        return [name for name in self.names() if "=" in name]

    def read_record(self, name: str) -> dict:
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def add_record(self, name: str, record: dict) -> None:
        """Write a JSON record atomically. Raises FileExistsError if the file already exists."""
        temp_path = self._hadoop_path(f".{secrets.token_hex(8)}.draft")
        target_path = self._hadoop_path(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    @cached_property
    def _file_system(self):
        return self._hadoop_path().getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _hadoop_path(self, name: str = ""):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )


class UniqueDirectory(Folder):
    """A randomly named directory. It is safe to delete because it contains only this run's output."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{secrets.token_hex(8)}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path(), True)

    def discard_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._file_system.deleteOnExit(self._hadoop_path())

    def discard_part(self, name: str) -> None:
        """Delete the named direct child of this directory, if it exists."""
        if name in self.names():
            self._file_system.delete(self._hadoop_path(name), True)


def new_scratch_dir(spark: SparkSession, prefix: str) -> UniqueDirectory:
    """Name a new folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave that setting out; it then gets a temporary folder for as long as it runs.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise InvalidArgumentError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="daytally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        root = sc.getCheckpointDir()
    return UniqueDirectory(Folder(spark, root), prefix)
