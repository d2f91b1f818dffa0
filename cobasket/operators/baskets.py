"""Level-one operators: caps, the universe size, item support and baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.sizing import broadcast_if_small


def cap_items(df: DataFrame, max_item_id: int | None, item_col: str = "title_id") -> DataFrame:
    """Keep rows whose item id is at most ``max_item_id`` (inclusive)."""
    if max_item_id is None:
        return df
    return df.where(F.col(item_col) <= F.lit(max_item_id))


def cap_baskets(df: DataFrame, max_basket_id: int | None, basket_col: str = "viewer_id") -> DataFrame:
    """Keep rows whose basket id is below ``max_basket_id`` (exclusive)."""
    if max_basket_id is None:
        return df
    return df.where(F.col(basket_col) < F.lit(max_basket_id))


def transactions(
    df: DataFrame,
    basket_col: str | Column,
    item_col: str | Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Distinct ``(group..., basket_id, item)`` pairs.

    Rows with a null basket or item are dropped first, so they count neither
    as items nor in the number of baskets.  Repeated rows collapse to one pair.
    """
    basket = F.col(basket_col) if isinstance(basket_col, str) else basket_col
    item = F.col(item_col) if isinstance(item_col, str) else item_col
    out = df.select(*group_cols, basket.alias("basket_id"), item.alias("item"))
    keep = F.col("basket_id").isNotNull() & F.col("item").isNotNull()
    for g in group_cols:
        keep = keep & F.col(g).isNotNull()
    return out.where(keep).distinct()


def count_baskets(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact number of distinct baskets, ``n_baskets``, per group."""
    if group_cols:
        return tx.groupBy(*group_cols).agg(F.count_distinct("basket_id").alias("n_baskets"))
    return tx.agg(F.count_distinct("basket_id").alias("n_baskets"))


def support_ratio(count: Column, n_baskets: Column) -> Column:
    """``count / N`` in double precision."""
    return count.cast("double") / n_baskets.cast("double")


def passes(support: Column, min_support: Column) -> Column:
    """The strict cutoff test of the mining job: ``support > min_support``.

    It is kept as a comparison of the double ratio; ``count > s * N`` differs
    from it on some inputs.
    """
    return support > min_support.cast("double")


def item_support(tx: DataFrame, group_cols: Sequence[str] = (), per_block: bool = False) -> DataFrame:
    """``(group..., item, support_count)``: distinct baskets holding each item.

    ``tx`` holds distinct pairs, so a plain count with map-side combine is the
    distinct-basket count; a hot item adds one partial count per task.  With
    ``per_block`` ``tx`` holds one row per rating line with a ``block_id``,
    and each ``(item, block_id)`` is counted on its own, repeated lines
    included.
    """
    keys = [*group_cols, "item", "block_id"] if per_block else [*group_cols, "item"]
    return tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("support_count"))


def keep_frequent_items(
    df: DataFrame,
    frequent_items: DataFrame,
    n_frequent: int,
    on: Sequence[str],
) -> DataFrame:
    """Semi join: keep only rows whose item is in ``frequent_items``."""
    return df.join(broadcast_if_small(frequent_items.select(*on).distinct(), n_frequent), list(on), "left_semi")


def build_baskets(tx: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Invert pairs into ``(group..., basket_id, items)`` with items ascending.

    ``collect_set`` merges partial sets per task before the shuffle; a basket
    holds at most one entry per distinct item.
    """
    return tx.groupBy(*group_cols, "basket_id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def distinct_baskets(baskets: DataFrame) -> DataFrame:
    """How many baskets share exactly the same item set."""
    return baskets.groupBy("items").agg(
        F.size("items").alias("k"), F.count(F.lit(1)).alias("n_viewers")
    ).select("items", "k", "n_viewers")
