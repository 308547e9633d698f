"""Parquet tables that are replaced as a whole, in one step.

A new version is written to a folder of its own beside the old ones.  Then an empty marker file that
names the folder is created, which a file system does completely or not at all, and the last marker
tells readers what to read.  A job that stops halfway leaves no marker, so the table stays as it
was.  Any number of readers and one writer may be at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKERS = "_versions"


class VersionedTable:
    """The table at ``path``, a folder that this class alone writes to.

    Versions written before this object was made are never deleted.  Of its own versions it keeps the
    last two, so that a reader of the one before can finish.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self._written: list[str] = []

    def _at(self, *parts: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *parts]))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _latest(self) -> str | None:
        folder, files = self._at(MARKERS)
        return max((f.getPath().getName() for f in files.listStatus(folder)), default=None) if files.exists(folder) else None

    def exists(self) -> bool:
        return self._latest() is not None

    def read(self) -> DataFrame:
        """The current version; a frame already read keeps showing the version it was read from."""
        latest = self._latest()
        if latest is None:
            raise FileNotFoundError(f"no complete version at {self.path}")
        return self.spark.read.parquet(f"{self.path}/{latest}")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be made from the current version, as the new version and switch to it."""
        latest = self._latest()
        name = f"{int(latest.split('-')[0]) + 1 if latest else 1:012d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{name}")
        marker, files = self._at(MARKERS, name)
        files.create(marker, False).close()
        self._written.append(name)
        while len(self._written) > 2:
            old = self._written.pop(0)
            for parts in ((MARKERS, old), (old,)):
                at, files = self._at(*parts)
                files.delete(at, True)
        return self.spark.read.schema(rows.schema).parquet(f"{self.path}/{name}")
