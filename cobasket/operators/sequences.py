"""Frequent orders of items: which item follows which in many baskets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import passes, support_ratio
from cobasket.operators.materialize import materialize, materialize_counted
from cobasket.operators.sizing import broadcast_if_small


def frequent_sequences(dated: DataFrame, min_support: float) -> DataFrame:
    """``(sequence, k, support_count, support)`` of every order that more than ``min_support`` of the baskets follow.

    ``dated`` holds ``(basket_id, item, day)``.  An item counts on its first
    day; a basket follows a sequence when its days strictly increase along it,
    so items of one day have no order.

    The search goes level by level over the baskets' own sequences.  Two that
    share all but the first item of one and the last of the other make a longer
    one; items of the same day never meet.
    """
    first = materialize(dated.groupBy("basket_id", "item").agg(F.min("day").alias("day")))
    n_baskets = first.select("basket_id").distinct().count()

    def frequent(held: DataFrame) -> tuple[DataFrame, int]:
        counts = held.groupBy("sequence").agg(F.count(F.lit(1)).alias("support_count"))
        counts = counts.withColumn("support", support_ratio(F.col("support_count"), F.lit(n_baskets)))
        return materialize_counted(counts.where(passes(F.col("support"), F.lit(min_support))))

    def keep(held: DataFrame, level: DataFrame, n: int) -> DataFrame:
        return materialize(held.join(broadcast_if_small(level.select("sequence"), n), "sequence", "left_semi"))

    def part(start: int, dropped: int) -> Column:
        return F.slice("sequence", start, F.size("sequence") - dropped)

    held = first.select("basket_id", F.array("item").alias("sequence"), "day")
    level, n = frequent(held)
    levels = [level]
    while n:
        held = keep(held, level, n)
        begins = held.select("basket_id", "sequence", part(2, 1).alias("shared"), F.col("day").alias("_reached"))
        ends = held.select("basket_id", part(1, 1).alias("shared"), F.element_at("sequence", -1).alias("_next"), "day")
        held = (
            begins.join(ends, ["basket_id", "shared"])
            .where(F.col("day") > F.col("_reached"))
            .select("basket_id", F.concat("sequence", F.array("_next")).alias("sequence"), "day")
        )
        level, n = frequent(held)
        levels.append(level)
    return reduce(DataFrame.unionByName, levels).select(
        "sequence", F.size("sequence").cast("int").alias("k"), "support_count", "support"
    )
