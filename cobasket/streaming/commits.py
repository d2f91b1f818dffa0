"""Batch outputs that are committed once and survive restarts.

A micro-batch writes its frames to a fresh attempt folder and then a marker
naming that attempt.  A batch replayed after a restart finds its marker and
does nothing; an attempt that never got its marker is ignored by readers.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


class BatchLog:
    """Committed outputs of a streaming job, one version per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _marker(self, version: int) -> str:
        return f"{self.path}/commits/v={version:012d}"

    def committed_versions(self) -> list[int]:
        versions = []
        for name in list_names(self.spark, f"{self.path}/commits"):
            if name.startswith("v=") and exists(self.spark, f"{self.path}/commits/{name}/_SUCCESS"):
                versions.append(int(name[2:]))
        return sorted(versions)

    def is_committed(self, version: int) -> bool:
        return exists(self.spark, f"{self._marker(version)}/_SUCCESS")

    def attempt(self, version: int) -> str | None:
        if not self.is_committed(version):
            return None
        return self.spark.read.text(self._marker(version)).first()[0]

    def commit(self, version: int, frames: dict[str, DataFrame], split_by: Sequence[str] = ()) -> str:
        """Write ``frames``, each in folders by ``split_by``, under a new attempt, then mark the version committed."""
        attempt = f"{self.path}/data/v={version:012d}/{uuid.uuid4().hex}"
        for name, df in frames.items():
            df.write.partitionBy(*split_by).parquet(f"{attempt}/{name}")
        # A marker without _SUCCESS was cut off by a stop and never counted.
        marker = self.spark.createDataFrame([(attempt,)], "value STRING").coalesce(1)
        marker.write.mode("overwrite").text(self._marker(version))
        return attempt

    def replace(self, frames: dict[str, DataFrame], split_by: Sequence[str] = ()) -> int:
        """Commit ``frames`` as the newest version, which readers see in place of earlier ones, all at once."""
        latest = self.latest()
        version = 0 if latest is None else latest + 1
        self.commit(version, frames, split_by)
        return version

    def frame(self, version: int, name: str, schema: StructType | None = None) -> DataFrame | None:
        """A frame of a committed version; an empty one needs its ``schema``."""
        attempt = self.attempt(version)
        if attempt is None or not exists(self.spark, f"{attempt}/{name}/_SUCCESS"):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{attempt}/{name}")

    def latest(self) -> int | None:
        versions = self.committed_versions()
        return versions[-1] if versions else None

    def all_rows(self, name: str) -> DataFrame | None:
        """The frame ``name`` of every committed version, in one scan however many there are."""
        markers = [self._marker(v) for v in self.committed_versions()]
        if not markers:
            return None
        attempts = [r["value"] for r in self.spark.read.text(markers).select("value").collect()]
        return self.spark.read.parquet(*[f"{attempt}/{name}" for attempt in attempts])
