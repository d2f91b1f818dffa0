"""The sets of items that most baskets share, without a cutoff."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.baskets import build_baskets, item_support, keep_frequent_items
from cobasket.operators.candidates import generate_candidates
from cobasket.operators.counting import BasketIndex
from cobasket.operators.materialize import materialize, materialize_counted
from cobasket.operators.pairs import pair_counts


def _last_count(sets: DataFrame, top: int) -> int:
    """The support count of number ``top`` among ``sets``; 0 if there are fewer."""
    best = sets.select("support_count").orderBy(F.desc("support_count")).limit(top)
    n, least = best.agg(F.count(F.lit(1)), F.min("support_count")).first()
    return least if n == top else 0


def top_itemsets(tx: DataFrame, top: int) -> DataFrame:
    """``(rank, itemset, k, support_count)``: the ``top`` sets of two or more items that most baskets hold.

    Ties go to the smaller set, then to the one whose items come first.  ``tx``
    holds distinct ``(basket_id, item)`` pairs.

    The pairs of the most popular items show how many baskets a listed set needs
    at least, which drops most items before all other pairs are counted.  Each
    level raises that count: a larger set is listed only if more baskets hold it
    than number ``top`` so far, so fewer than ``top`` sets are ever extended.
    """
    tx = materialize(tx)
    items = materialize(item_support(tx))
    # So many items have at least ``top`` pairs.
    popular = items.orderBy(F.desc("support_count"), "item").limit(math.isqrt(2 * top) + 2)
    first_pairs = pair_counts(build_baskets(keep_frequent_items(tx, popular, 2 * top, ["item"])))
    needed = _last_count(first_pairs.withColumnRenamed("n_both", "support_count"), top)
    able, n_able = materialize_counted(items.where(F.col("support_count") >= needed))
    baskets, n_baskets = materialize_counted(build_baskets(keep_frequent_items(tx, able, n_able, ["item"])))
    pairs = pair_counts(baskets).where(F.col("n_both") >= needed)
    level = materialize(pairs.select(F.array("a", "b").alias("itemset"), F.col("n_both").alias("support_count")))
    levels, k, index = [level], 2, None
    while True:
        needed = max(needed, _last_count(reduce(DataFrame.unionByName, levels), top))
        growing, n = materialize_counted(level.where(F.col("support_count") > needed).select("itemset"))
        if n < 2:
            break
        if index is None:
            index = BasketIndex(baskets, keep_baskets=False, n_baskets=n_baskets)
        k += 1
        candidates, n_candidates = materialize_counted(generate_candidates(growing, prune=True, n_rows=n * (k - 1)))
        level = materialize(index.support(candidates, n_candidates, k).where(F.col("support_count") > needed))
        levels.append(level)
    found = reduce(DataFrame.unionByName, levels).withColumn("k", F.size("itemset"))
    order = [F.desc("support_count"), "k", "itemset"]
    # At most ``top`` rows are left to number.
    return found.orderBy(*order).limit(top).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "itemset", "k", "support_count"
    )
