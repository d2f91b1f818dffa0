"""The mining pipeline: from rating rows to frequent sets, rules and level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.baskets import cap_baskets, cap_items, transactions
from cobasket.operators.materialize import materialize
from cobasket.operators.mining import ITEMSET_COLUMNS, MiningResult, Universe, mine_itemsets


def mine(
    df: DataFrame,
    min_support: float,
    basket_col: str = "viewer_id",
    item_col: str = "title_id",
    max_size: int | None = None,
    max_item_id: int | None = None,
    max_basket_id: int | None = None,
    group_cols: Sequence[str] = (),
    track_levels: bool = False,
    per_block: bool = False,
    block_col: str = "block_id",
    **kwargs,
) -> MiningResult:
    """Caps, then distinct (basket, item) pairs, then the search for frequent sets.

    The item cap is inclusive and the basket cap exclusive; both bound id
    values and are applied before N is counted.  With ``per_block`` level one
    is judged per block by line count (see :func:`mine_per_block`), which
    cannot be combined with ``group_cols``.
    ``method`` (``"levelwise"``, ``"fpgrowth"`` or ``"auto"``) passes through
    to :func:`cobasket.operators.mining.mine_itemsets`.
    """
    capped = cap_baskets(cap_items(df, max_item_id, item_col), max_basket_id, basket_col)
    if per_block:
        if group_cols:
            raise ValueError("per-block counting has no groups")
        lines = capped.select(
            F.col(basket_col).alias("basket_id"), F.col(item_col).alias("item"), F.col(block_col).alias("block_id")
        )
        return mine_per_block(lines, min_support, max_size=max_size, track_levels=track_levels, **kwargs)
    tx = transactions(capped, basket_col, item_col, group_cols)
    return mine_itemsets(
        tx, min_support, max_size=max_size, group_cols=group_cols, track_levels=track_levels, **kwargs
    )


def itemset_rows(result: MiningResult) -> DataFrame:
    return result.itemsets.select(*result.group_cols, *ITEMSET_COLUMNS)


def per_block_first_level(lines: DataFrame, universe: Universe) -> tuple[DataFrame, DataFrame]:
    """Level one judged per block, counting lines (repeats included).

    ``lines`` holds ``(basket_id, item, block_id, n_lines)``.
    A block passes when its line count / N is above the cutoff.  Returns the
    level-one sets (one per item with a passing block, with the count of its
    largest passing block) and the lines of passing blocks.
    """
    per_block = lines.groupBy("item", "block_id").agg(F.sum("n_lines").alias("support_count"))
    passing = universe.frequent(per_block)
    first = passing.groupBy("item").agg(
        F.max("support_count").alias("support_count"), F.max("support").alias("support")
    )
    first_level = first.select(
        F.array("item").alias("itemset"),
        F.lit(1).cast("int").alias("k"),
        F.col("support_count").cast("bigint"),
        "support",
    )
    kept_lines = lines.join(passing.select("item", "block_id"), ["item", "block_id"], "left_semi")
    return first_level, kept_lines


def mine_per_block(lines: DataFrame, min_support: float, **kwargs) -> MiningResult:
    """Per-block counting: level one judged per block, later levels by distinct baskets.

    ``lines`` holds ``(basket_id, item, block_id)`` rating lines; N is the
    number of distinct baskets over all lines.  Baskets hold only items of
    passing blocks.  A single item's support is that of its largest passing
    block, which is also what its rules divide by.
    """
    clean = lines.where(F.col("basket_id").isNotNull() & F.col("item").isNotNull())
    # One pass over the input: lines are dealt by basket and kept, and N, the
    # block counts and the baskets all come from that copy.
    by_basket = clean.repartition("basket_id").groupBy("basket_id", "item", "block_id")
    clean = materialize(by_basket.agg(F.count(F.lit(1)).alias("n_lines")), keep_partitioning=True)
    universe = Universe.of(clean.select("basket_id"), min_support)
    first_level, kept_lines = per_block_first_level(clean, universe)
    tx = kept_lines.select("basket_id", "item").distinct()
    return mine_itemsets(tx, min_support, universe=universe, first_level=first_level, **kwargs)
