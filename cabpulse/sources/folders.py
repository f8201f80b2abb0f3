"""Directory operations on the cluster's shared file system.

Output is written to a hidden staging path and then renamed, so readers never see partial output and
retries can detect completed writes. Like streaming checkpoints, this requires an atomic rename.
Output is never overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on any Spark-accessible file system, backed by Hadoop's ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _location(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        if self._parent:
            return self._parent._files
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any process."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def ensure(self) -> Folder:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._files.mkdirs(self._location)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden entries."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM so the number of Py4J calls does not grow with the directory size.
        entries = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        joined_paths = (
            self._java("scala.Predef").genericWrapArray(entries).mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_bytes(self, name: str, content: bytes, replace: bool = False) -> None:
        """Write a small file without starting a Spark job."""
        stream = self._files.create((self / name)._location, replace)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        self.write_bytes(name, text.encode(), replace)

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or ``None`` if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._files.open(file._location)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_once(self, write_fn: Callable[[str], None]) -> Folder:
        """Atomically create this directory, if missing, by calling ``write_fn`` on a staging path and renaming it."""
        if not self.exists():
            parent_path, separator, _ = self.path.rpartition("/")
            staging = Folder(
                self.spark,
                f"{parent_path}{separator}_staging-{uuid.uuid4().hex}",
                self._parent,
            )
            write_fn(staging.path)
            staging.move_to(self)
        return self

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write ``df`` to this path as Parquet, unless an earlier attempt already did, and read it back."""
        self.create_once(df.write.partitionBy(*partition_by).parquet)
        return self.spark.read.schema(df.schema).parquet(self.path)


class TemporaryFolder(Folder):
    """A directory with a unique random name. This is the only ``Folder`` type that supports deletion."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, f"{root}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
