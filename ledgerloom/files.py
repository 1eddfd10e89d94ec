"""Directory operations on any Hadoop-compatible file system, using the session's Hadoop configuration."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession

# Maximum bytes read from a file source per micro-batch.
BATCH_BYTES = 64 * 2**30


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory that Spark can read, on HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch the listing as a single "{path,path}" string to avoid one Py4J call per entry.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        parent = self._system.makeQualified(self._path).toString()
        return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])

    def rename(self, target: Folder) -> None:
        """Rename the directory to `target`, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class ManagedFolder(Folder):
    """A uniquely named directory owned by this process. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        super().__init__(spark, f"{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)
