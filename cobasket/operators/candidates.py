"""Candidate generation for the next level of the level-wise search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, chunks


def generate_candidates(
    itemsets: DataFrame,
    group_cols: Sequence[str] = (),
    prune: bool = False,
    n_rows: int | None = None,
    limit: int = BROADCAST_ROW_LIMIT,
    with_parent: bool = False,
) -> DataFrame:
    """All sets one larger that are the union of two given sets of one size.

    ``itemsets`` holds ``(group..., itemset)`` of size k-1, sorted and
    distinct.  Two such sets have a union of size k exactly when they share a
    core of k-2 items, so each set is exploded into ``(core, x)`` rows and the
    rows are equi-joined on the core.  With ``prune`` only candidates whose k
    subsets of size k-1 are all given survive: such a candidate is produced by
    exactly k(k-1)/2 pairs.  ``n_rows``, the number of exploded rows (given
    sets times their size), lets that side be broadcast when it is small; at
    the second level every core is empty, so the broadcast keeps the single
    join key from landing in one task.  ``with_parent`` adds ``parent``, one of
    the given sets that the candidate extends by one item.
    """
    g = list(group_cols)
    exploded = itemsets.select(*g, "itemset", F.explode("itemset").alias("x")).select(
        *g, F.array_remove("itemset", F.col("x")).alias("core"), "x", "itemset"
    )
    right = exploded.select(*g, "core", F.col("x").alias("y"))
    if n_rows is None or n_rows <= limit:
        sides = [broadcast_if_small(right, n_rows, limit) if n_rows is not None else right]
    else:
        # Too many rows to ship at once: ship them in checked chunks, so a
        # core shared by many sets (at level two, all of them) never lands
        # in one task.
        sides = [F.broadcast(part) for part in chunks(right, "y", n_rows, limit)]
    cand = None
    for side in sides:
        pairs = exploded.join(side, [*g, "core"]).where(F.col("x") < F.col("y"))
        part = pairs.select(*g, F.array_sort(F.concat("core", F.array("x", "y"))).alias("itemset"), F.col("itemset").alias("parent"))
        cand = part if cand is None else cand.unionByName(part)
    out = [*g, "itemset", "parent"] if with_parent else [*g, "itemset"]
    if not (prune or with_parent):
        return cand.select(*out).distinct()
    found = cand.groupBy(*g, "itemset").agg(F.count(F.lit(1)).alias("_pairs"), F.min("parent").alias("parent"))
    if prune:
        k = F.size("itemset")
        found = found.where(F.col("_pairs") == (k * (k - 1) / 2).cast("bigint"))
    return found.select(*out)
