"""Baskets shared by every two items, without a support cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Items of a basket that are paired in one step; larger baskets are cut into such parts.
PART = 1_000


def pair_counts(baskets: DataFrame, group_cols: Sequence[str] = (), part: int = PART) -> DataFrame:
    """``(group..., a, b, n_both)`` for items ``a < b`` that share a basket.

    ``baskets`` holds sorted distinct ``items``.  Pairs are counted in the task
    that makes them; only one partial count per pair and task is shuffled.  The
    pairs of a basket with more than ``part`` items are made by many tasks: one
    for every two parts of the basket.
    """
    g = list(group_cols)
    large = F.size("items") > part
    whole = baskets.where(~large).select(*g, F.col("items").alias("left"), F.lit(None).cast(dict(baskets.dtypes)["items"]).alias("right"))
    n_parts = F.ceil(F.size("items") / part).cast("int")
    left, right = (F.slice("items", F.col(at) * part + 1, F.lit(part)) for at in ("_i", "_j"))
    parts = (
        baskets.where(large)
        .select(*g, "items", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("_i"), n_parts.alias("_n"))
        .select(*g, "items", "_i", F.explode(F.sequence("_i", F.col("_n") - 1)).alias("_j"))
        .select(*g, left.alias("left"), F.when(F.col("_i") != F.col("_j"), right).alias("right"), F.rand(seed=5).alias("_task"))
        .repartition("_task")
        .drop("_task")
    )
    first = whole.unionByName(parts).select(*g, "left", "right", F.posexplode("left").alias("_at", "a"))
    later = F.coalesce("right", F.slice("left", F.col("_at") + 2, F.size("left")))
    return first.select(*g, "a", F.explode(later).alias("b")).groupBy(*g, "a", "b").agg(
        F.count(F.lit(1)).alias("n_both")
    )


def most_similar(pairs: DataFrame, item_counts: DataFrame, top: int) -> DataFrame:
    """``(item, rank, similar_item, n_both, similarity)``: the ``top`` items that overlap most with each item.

    The similarity is baskets with both items over baskets with either;
    ``item_counts`` holds ``(item, support_count)``.  Ties go to the smaller item.
    """
    count_a = item_counts.select(F.col("item").alias("a"), F.col("support_count").alias("_in_a"))
    count_b = item_counts.select(F.col("item").alias("b"), F.col("support_count").alias("_in_b"))
    either = F.col("_in_a") + F.col("_in_b") - F.col("n_both")
    scored = pairs.join(count_a, "a").join(count_b, "b").withColumn(
        "similarity", F.col("n_both").cast("double") / either.cast("double")
    )
    both_ways = F.array(
        F.struct(F.col("a").alias("item"), F.col("b").alias("similar_item")),
        F.struct(F.col("b").alias("item"), F.col("a").alias("similar_item")),
    )
    best = Window.partitionBy("item").orderBy(F.desc("similarity"), "similar_item")
    return (
        scored.select(F.explode(both_ways).alias("_p"), "n_both", "similarity")
        .select("_p.*", "n_both", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= top)
        .select("item", "rank", "similar_item", "n_both", "similarity")
    )
