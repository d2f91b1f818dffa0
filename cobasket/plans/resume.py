"""Mining that survives a stop: each finished level is committed to storage.

A level counts as finished only when its write has committed (Spark leaves a
``_SUCCESS`` file) and a marker naming that attempt is written after it.  A
restart reads N and the committed levels, ignores attempts that never
committed, and continues with the next level.  Nothing already written is
deleted; a new attempt always goes to a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.operators.mining import MiningResult, Universe, mine_itemsets


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class LevelStore:
    """Committed levels of one mining run under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _marker(self, name: str) -> str:
        return f"{self.path}/committed/{name}"

    def _read_marker(self, name: str) -> str | None:
        marker = self._marker(name)
        if not _exists(self.spark, f"{marker}/_SUCCESS"):
            return None
        row = self.spark.read.text(marker).first()
        return row[0] if row else None

    def _commit(self, name: str, attempt: str) -> None:
        # A marker without _SUCCESS was cut off by a stop and never counted.
        marker = self.spark.createDataFrame([(attempt,)], "value STRING").coalesce(1)
        marker.write.mode("overwrite").text(self._marker(name))

    def save_universe(self, universe: Universe) -> None:
        attempt = f"{self.path}/universe/{uuid.uuid4().hex}"
        self.spark.createDataFrame(
            [(universe.n_baskets, universe.min_support)], "n_baskets BIGINT, min_support DOUBLE"
        ).write.parquet(attempt)
        self._commit("universe", attempt)

    def load_universe(self) -> Universe | None:
        attempt = self._read_marker("universe")
        if attempt is None:
            return None
        return Universe(self.spark.read.parquet(attempt), ())

    def save_level(self, k: int, df: DataFrame) -> None:
        attempt = f"{self.path}/levels/k={k}/{uuid.uuid4().hex}"
        df.write.parquet(attempt)
        self._commit(f"k={k}", attempt)

    def completed(self) -> dict[int, DataFrame]:
        """Committed levels 1, 2, ... up to the first one missing."""
        levels = {}
        k = 1
        while True:
            attempt = self._read_marker(f"k={k}")
            if attempt is None:
                return levels
            levels[k] = self.spark.read.parquet(attempt)
            k += 1


def mine_resumable(
    tx: DataFrame,
    min_support: float,
    store: LevelStore,
    stop_after_level: int | None = None,
    max_size: int | None = None,
) -> MiningResult:
    """Level-wise mining that commits each level and resumes from the last one.

    On a fresh store N is counted and committed first.  On a restart the
    stored N and completed levels are reused; the result equals an unbroken
    run.  ``stop_after_level`` ends this run after that level.
    """
    universe = store.load_universe()
    if universe is None:
        universe = Universe.of(tx, min_support)
        store.save_universe(universe)
    elif abs(universe.min_support - min_support) > 0:
        raise ValueError("the stored run used another cutoff")
    done = store.completed()
    result = mine_itemsets(
        tx,
        min_support,
        max_size=max_size,
        universe=universe,
        completed=done,
        on_level=store.save_level,
        stop_after_level=stop_after_level,
    )
    return result


def frequent_from_store(store: LevelStore) -> DataFrame:
    levels = store.completed()
    frames = [levels[k] for k in sorted(levels)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("itemset", F.col("k").cast("int"), "support_count", "support")
