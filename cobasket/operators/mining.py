"""Level-wise frequent itemset mining.

Level one counts distinct baskets per item; later levels join the frequent
sets of the level below into candidates and count them with basket bitmaps
(see :mod:`cobasket.operators.counting`).  Each level is materialized to a
reliable checkpoint, so a lost executor costs at most the current level, and
only scalars (set counts per level) come back to the driver.

All operators take optional ``group_cols``: each group (a year, a cap
setting) is mined on its own, with its own number of baskets and cutoff, in
the same jobs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cobasket.operators.baskets import (
    build_baskets,
    count_baskets,
    item_support,
    keep_frequent_items,
    passes,
    support_ratio,
)
from cobasket.operators.candidates import generate_candidates
from cobasket.operators.counting import SMALLEST_PART, BasketIndex
from cobasket.operators.materialize import materialize, materialize_counted
from cobasket.operators.rules import association_rules
from cobasket.operators.sizing import broadcast_if_small

ITEMSET_COLUMNS = ["itemset", "k", "support_count", "support"]


class Universe:
    """Number of baskets N and cutoff, for the whole input or per group.

    N is counted once, before any support filter, and never shrinks when
    baskets are later dropped.
    """

    def __init__(self, table: DataFrame, group_cols: Sequence[str], n_groups: int | None = None):
        self.group_cols = list(group_cols)
        if self.group_cols:
            self.table = materialize(table.select(*self.group_cols, "n_baskets", "min_support"))
            self.n_groups = self.table.count() if n_groups is None else n_groups
            self.n_baskets = None
            self.min_support = None
        else:
            row = table.select("n_baskets", "min_support").first()
            self.table = table
            self.n_groups = 1
            self.n_baskets = int(row["n_baskets"]) if row is not None and row["n_baskets"] is not None else 0
            self.min_support = float(row["min_support"]) if row is not None else None

    @classmethod
    def of(cls, tx: DataFrame, min_support: float | None, group_cols: Sequence[str] = ()) -> "Universe":
        counts = count_baskets(tx, group_cols)
        if min_support is not None:
            counts = counts.withColumn("min_support", F.lit(float(min_support)).cast("double"))
        return cls(counts, group_cols)

    @classmethod
    def of_baskets(cls, baskets: DataFrame, min_support: float | None, group_cols: Sequence[str] = ()) -> "Universe":
        """N from a table with one row per distinct basket."""
        if group_cols:
            counts = baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n_baskets"))
        else:
            counts = baskets.agg(F.count(F.lit(1)).alias("n_baskets"))
        if min_support is not None:
            counts = counts.withColumn("min_support", F.lit(float(min_support)).cast("double"))
        return cls(counts, group_cols)

    @classmethod
    def fixed(cls, spark, n_baskets: int, min_support: float) -> "Universe":
        """A known N and cutoff, for the whole input."""
        universe = cls.__new__(cls)
        universe.group_cols = []
        universe.table = spark.createDataFrame(
            [(int(n_baskets), float(min_support))], "n_baskets BIGINT, min_support DOUBLE"
        )
        universe.n_groups = 1
        universe.n_baskets = int(n_baskets)
        universe.min_support = float(min_support)
        return universe

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``n_baskets`` and ``min_support`` columns to ``df``."""
        if not self.group_cols:
            return df.withColumn("n_baskets", F.lit(self.n_baskets).cast("bigint")).withColumn(
                "min_support", F.lit(self.min_support).cast("double")
            )
        return df.join(broadcast_if_small(self.table, self.n_groups), self.group_cols)

    def frequent(self, counts: DataFrame) -> DataFrame:
        """``counts`` (with ``support_count``) plus ``support``, filtered by the strict cutoff."""
        with_n = self.attach(counts).withColumn(
            "support", support_ratio(F.col("support_count"), F.col("n_baskets"))
        )
        return with_n.where(passes(F.col("support"), F.col("min_support"))).drop("n_baskets", "min_support")


@dataclass
class LevelStats:
    """Sizes of one level: per group as small DataFrames, or plain numbers without groups."""

    k: int
    n_candidates: DataFrame | int
    n_frequent: int
    n_baskets_kept: DataFrame | int


@dataclass
class MiningResult:
    """Frequent sets of every level, plus what a run reports per level.

    ``baskets`` holds the frequent items of each basket that has any.
    """

    itemsets: DataFrame
    universe: Universe
    group_cols: list[str]
    levels: dict[int, DataFrame] = field(default_factory=dict)
    kept_baskets: dict[int, DataFrame] = field(default_factory=dict)
    stats: list[LevelStats] = field(default_factory=list)
    baskets: DataFrame | None = None
    n_itemsets: int = 0

    def rules(self) -> DataFrame:
        return association_rules(self.itemsets, self.group_cols, self.n_itemsets)

    def summary(self) -> DataFrame:
        """``(group..., k, n_candidates, n_frequent, n_baskets_kept)`` per reported level."""
        g = self.group_cols
        if not g:
            rows = []
            for s in self.stats:
                n_cand = s.n_candidates.first()["n_candidates"] if isinstance(s.n_candidates, DataFrame) else s.n_candidates
                kept = s.n_baskets_kept.first()["n_baskets_kept"] if isinstance(s.n_baskets_kept, DataFrame) else s.n_baskets_kept
                rows.append((s.k, int(n_cand or 0), int(s.n_frequent), int(kept or 0)))
            return self.itemsets.sparkSession.createDataFrame(
                rows, "k INT, n_candidates BIGINT, n_frequent BIGINT, n_baskets_kept BIGINT"
            )
        frames = []
        for s in self.stats:
            frequent = self.levels[s.k].groupBy(*g).agg(F.count(F.lit(1)).alias("n_frequent"))
            row = s.n_candidates.join(frequent, g, "left").join(s.n_baskets_kept, g, "left")
            frames.append(
                row.select(
                    *g,
                    F.lit(s.k).cast("int").alias("k"),
                    F.col("n_candidates").cast("bigint"),
                    F.coalesce(F.col("n_frequent"), F.lit(0)).cast("bigint").alias("n_frequent"),
                    F.coalesce(F.col("n_baskets_kept"), F.lit(0)).cast("bigint").alias("n_baskets_kept"),
                )
            )
        return reduce(lambda a, b: a.unionByName(b), frames)


def _empty_itemsets(spark, tx: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    item_type = tx.schema["item"].dataType
    fields = [tx.schema[g] for g in group_cols] + [
        T.StructField("itemset", T.ArrayType(item_type, False), False),
        T.StructField("k", T.IntegerType(), False),
        T.StructField("support_count", T.LongType(), False),
        T.StructField("support", T.DoubleType(), False),
    ]
    return spark.createDataFrame([], T.StructType(fields))


def level_one(tx: DataFrame, universe: Universe) -> DataFrame:
    """Frequent single items: ``(group..., itemset=[item], k=1, support_count, support)``."""
    g = universe.group_cols
    freq = universe.frequent(item_support(tx, g))
    return freq.select(
        *g,
        F.array(F.col("item")).alias("itemset"),
        F.lit(1).cast("int").alias("k"),
        F.col("support_count").cast("bigint"),
        "support",
    )


def _count_rows(df: DataFrame, g: Sequence[str], name: str) -> DataFrame:
    if g:
        return df.groupBy(*g).agg(F.count(F.lit(1)).cast("bigint").alias(name))
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name))


def _mine_fpgrowth(tx: DataFrame, universe: Universe, first_level: DataFrame | None) -> MiningResult:
    from cobasket.operators.fpgrowth import fpgrowth_itemsets

    first = materialize((first_level if first_level is not None else level_one(tx, universe)).select(*ITEMSET_COLUMNS))
    n_first = first.count()
    items = first.select(F.get("itemset", 0).alias("item"))
    baskets = build_baskets(keep_frequent_items(tx, items, n_first, ["item"]))
    found = materialize(fpgrowth_itemsets(baskets, universe.n_baskets, universe.min_support))
    if first_level is not None:
        found = found.where(F.col("k") >= 2).unionByName(first)
    return MiningResult(
        itemsets=found, universe=universe, group_cols=[], baskets=baskets, n_itemsets=found.count()
    )


def mine_itemsets(
    tx: DataFrame,
    min_support: float | None = None,
    max_size: int | None = None,
    group_cols: Sequence[str] = (),
    universe: Universe | None = None,
    first_level: DataFrame | None = None,
    prune: bool = True,
    track_levels: bool = False,
    completed: dict[int, DataFrame] | None = None,
    on_level: Callable[[int, DataFrame], None] | None = None,
    stop_after_level: int | None = None,
    method: str = "levelwise",
) -> MiningResult:
    """Every set of items held by more than ``min_support`` of the baskets.

    ``tx`` holds distinct ``(group..., basket_id, item)`` pairs (see
    :func:`cobasket.operators.baskets.transactions`).  A set is frequent when
    ``support_count / N > min_support`` in double precision.  The search stops
    when a level has at most one frequent set (per group), or after
    ``max_size`` items.

    ``first_level`` replaces the computed level one (its items then decide
    which items reach the baskets).  ``prune`` drops candidates with an
    infrequent subset before counting; with ``track_levels`` every unpruned
    candidate is counted so the per-level candidate counts and kept baskets of
    the plain algorithm are reported.  ``completed`` holds levels finished by
    an earlier run, which are reused instead of recomputed; ``on_level`` is
    called with each newly finished level; ``stop_after_level`` ends the run
    early after that level.

    ``method="fpgrowth"`` runs MLlib's FP-growth on the baskets of frequent
    items instead of the level-wise search (no groups, size cap, tracking or
    resume); ``"auto"`` picks it only when none of those is asked for.
    """
    g = list(group_cols)
    spark = tx.sparkSession
    # One shuffle of the pairs builds every basket; the copy keeps its
    # partitioning by basket, so N, item counts and the baskets of frequent
    # items are all derived from it without moving pairs again.
    all_baskets, n_rows = materialize_counted(build_baskets(tx, g), keep_partitioning=True)
    if universe is None:
        if g:
            universe = Universe.of_baskets(all_baskets, min_support, g)
        else:
            universe = Universe.fixed(spark, n_rows, min_support)
    tx = all_baskets.select(*g, "basket_id", F.explode("items").alias("item"))
    plain = not g and max_size is None and not track_levels and not completed and stop_after_level is None
    if method == "auto":
        method = "fpgrowth" if plain and first_level is None else "levelwise"
    if method == "fpgrowth":
        if not plain:
            raise ValueError("fpgrowth mines one group without size cap, tracking or resume")
        return _mine_fpgrowth(tx, universe, first_level)
    if method != "levelwise":
        raise ValueError(f"unknown method {method!r}")
    completed = dict(completed or {})

    level_rows: dict[int, DataFrame] = {}
    counts: dict[int, int] = {}
    if 1 in completed:
        level_rows[1] = completed[1]
    else:
        first = first_level if first_level is not None else level_one(tx, universe)
        level_rows[1], counts[1] = materialize_counted(first.select(*g, *ITEMSET_COLUMNS))
        if on_level:
            on_level(1, level_rows[1])
    if 1 not in counts:
        counts[1] = level_rows[1].count()

    frequent_items = level_rows[1].select(*g, F.get("itemset", 0).alias("item"))
    kept_tx = keep_frequent_items(tx, frequent_items, counts[1], [*g, "item"])
    baskets = build_baskets(kept_tx, g)
    index = BasketIndex(baskets, g, keep_baskets=track_levels, n_baskets=universe.n_baskets)

    result = MiningResult(itemsets=level_rows[1], universe=universe, group_cols=g, baskets=baskets)
    if track_levels:
        n_cand = _count_rows(tx.select(*g, "item").distinct(), g, "n_candidates")
        kept_n = _count_rows(index.baskets, g, "n_baskets_kept")
        result.stats.append(LevelStats(1, n_cand, counts[1], kept_n))
        result.kept_baskets[1] = index.baskets.select(*g, "basket_id", "items")

    k = 2
    while True:
        if stop_after_level is not None and k > stop_after_level:
            break
        if max_size is not None and k > max_size:
            break
        prev = level_rows[k - 1]
        if g:
            widest = prev.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
        else:
            widest = counts[k - 1]
        if widest <= 1:
            break
        if k in completed and not track_levels:
            level_rows[k] = completed[k]
            counts[k] = level_rows[k].count()
            k += 1
            continue
        candidates = generate_candidates(
            prev.select(*g, "itemset"),
            g,
            prune=prune and not track_levels,
            n_rows=counts[k - 1] * (k - 1),
            with_parent=index.sets is not None,
        )
        # Two sets give at most one candidate, so this bounds the candidates
        # without counting them; only a larger bound needs the exact count.
        n_candidates = counts[k - 1] * (counts[k - 1] - 1) // 2
        if n_candidates * k > SMALLEST_PART or track_levels:
            candidates, n_candidates = materialize_counted(candidates)
        if track_levels:
            summaries = materialize(index.bucket_summaries(candidates, n_candidates, k))
            support = index.support_from(summaries)
        else:
            support = index.support(candidates, n_candidates, k)
        frequent = universe.frequent(support).select(
            *g, "itemset", F.lit(k).cast("int").alias("k"), "support_count", "support"
        )
        level_rows[k], counts[k] = materialize_counted(frequent)
        if track_levels:
            kept = materialize(index.kept_bitmaps(summaries))
            result.stats.append(
                LevelStats(
                    k,
                    _count_rows(candidates, g, "n_candidates") if g else n_candidates,
                    counts[k],
                    BasketIndex.count_kept(kept, g),
                )
            )
            result.kept_baskets[k] = index.kept_baskets(kept)
        if on_level and k not in completed:
            on_level(k, level_rows[k])
        if counts[k] > 1 and k not in (max_size, stop_after_level):
            index.keep_sets(level_rows[k], counts[k], k)
        k += 1

    result.levels = level_rows
    result.itemsets = reduce(lambda a, b: a.unionByName(b), [level_rows[i] for i in sorted(level_rows)])
    result.n_itemsets = sum(counts.values())
    if result.n_itemsets == 0:
        result.itemsets = _empty_itemsets(spark, tx, g)
    return result


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_size: int | None = None,
    n_baskets: int | None = None,
    method: str = "levelwise",
) -> MiningResult:
    """Frequent sets of ``baskets(basket_id, items)``.

    ``n_baskets`` fixes N when the table leaves out baskets that hold no
    item (they still count in the denominator); by default N is the number
    of distinct baskets given, empty ones included.
    """
    tx = baskets.select("basket_id", F.explode("items").alias("item")).where(F.col("item").isNotNull()).distinct()
    if n_baskets is None:
        n_baskets = baskets.where(F.col("basket_id").isNotNull()).select("basket_id").distinct().count()
    universe = Universe.fixed(baskets.sparkSession, n_baskets, min_support)
    return mine_itemsets(tx, min_support, max_size=max_size, universe=universe, method=method)
