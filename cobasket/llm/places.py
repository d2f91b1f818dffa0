"""The place of every row among the rows with equal keys, however many those are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved
from cobasket.operators.sizing import broadcast_if_small

PARTITION_BITS = 33  # monotonically_increasing_id counts the rows of a partition below these bits


def with_place(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2, ... among the rows that share ``keys``, in ``order``.

    The whole table is sorted over all tasks by ``keys`` and ``order``; what
    came before a task's first row of a key follows from row counts per task.
    So no task holds all rows of a hot key.  Null keys are equal to each other
    and come first.  ``rows`` should be narrow and already written, as it is
    read once more to choose the ranges.
    """
    number = F.monotonically_increasing_id()
    spread = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    rows_at = saved(spread.withColumn("_at", number), "sorted").withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    runs = rows_at.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    earlier = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_part")) - F.col("_rows")
    same = {k: f"_key_{i}" for i, k in enumerate(keys)} | {"_part": "_of_part"}
    runs = saved(runs.withColumn("_earlier", earlier).drop("_rows").withColumnsRenamed(same), "sorted-runs")
    match = F.lit(True)
    for a, b in same.items():
        match = match & F.col(a).eqNullSafe(F.col(b))
    placed = rows_at.join(broadcast_if_small(runs, runs.count()), match)
    return placed.withColumn("place", F.col("_at") - F.col("_first") + F.col("_earlier")).select(*rows.columns, "place")
