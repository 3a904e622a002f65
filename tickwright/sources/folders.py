"""File operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system. Use ``path / name`` to build a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def _location(self):
        return self._new_path(self.path)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        parent = copy(self)
        parent.path = (
            self._files.makeQualified(self._location).getParent().toString().rstrip("/")
        )
        return parent

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def child_names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, target: HadoopPath) -> None:
        """Atomically rename this path. Raise ``FileExistsError`` if ``target`` exists."""
        self._files.mkdirs(target._location.getParent())
        moved = not target.exists() and self._files.rename(
            self._location, target._location
        )
        # If the target is created between the check and the rename, Hadoop moves the source into it.
        if not moved or (target / self.name).exists():
            raise FileExistsError(f"{target.path} was made by another writer")

    def remove(self) -> None:
        self._files.delete(self._location, True)
