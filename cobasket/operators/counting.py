"""Support counting with basket bitmaps.

Every basket gets a position: the high bits of ``monotonically_increasing_id``
name a bucket of 32,768 baskets inside one task's output, the low 15 bits the
basket's bit in that bucket.  Each ``(item, bucket)`` becomes one fixed-size
bitmap (``bitmap_construct_agg``).  A candidate's support in a bucket is the
bit count of the AND of its items' bitmaps, so counting never emits a row per
basket and candidate, never enumerates the pairs inside a basket, and a hot
item is split across all buckets.  Bitmaps are hash-partitioned by bucket, and
candidates are broadcast in checked chunks, so the per-bucket AND runs without
a shuffle; only one partial count per candidate and task is shuffled.

A level-wise search keeps the bitmaps of the frequent sets of the level below.
Each candidate extends one of them by an item, so two bitmaps per candidate and
bucket are enough, however large the candidates are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.materialize import materialize, materialize_counted
from cobasket.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, chunks

# Spark's bitmap functions use fixed 4 KB bitmaps of 32,768 bits.
BUCKET_BITS = 15
BUCKET_MASK = (1 << BUCKET_BITS) - 1
# Keeping a level's bitmaps takes a job of its own, which so many buckets repay.
LEAST_BUCKETS_TO_KEEP = 16
# Candidates are dealt over more tasks than there are buckets in parts of at least so many rows.
SMALLEST_PART = 250_000


def bit_is_set(bitmap: Column, pos: Column) -> Column:
    """Whether bit ``pos`` of a ``bitmap_construct_agg`` bitmap is set."""
    byte = F.conv(F.hex(F.substr(bitmap, F.shiftright(pos, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return F.bit_get(byte, pos.bitwiseAND(F.lit(7)).cast("int")) == 1


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


class BasketIndex:
    """Baskets with bit positions, and one bitmap per ``(group..., part, bucket)``, where a part is ``[item]``.

    ``baskets`` holds ``(group..., basket_id, items)`` with distinct items.
    The bitmaps are materialized once, which fixes every position for the
    run; with ``keep_baskets`` the positioned baskets are materialized too,
    so kept baskets can be looked up by position later.  ``items``
    (``group..., item``) limits the bitmaps to the items that will be asked for.
    """

    def __init__(
        self,
        baskets: DataFrame,
        group_cols: Sequence[str] = (),
        keep_baskets: bool = True,
        n_baskets: int | None = None,
        items: DataFrame | None = None,
    ):
        self.group_cols = list(group_cols)
        # A copy is taken first: otherwise the few tasks below would also build
        # the baskets, with sort memory for each partition they take in.
        if n_baskets is None:
            baskets, n_baskets = materialize_counted(baskets, keep_partitioning=True)
        else:
            baskets = materialize(baskets, keep_partitioning=True)
        # Positions are dense inside a task, so tasks of about one bucket each
        # keep the bitmaps full; ``n_baskets`` is an upper bound of the rows.
        self.n_buckets = n_tasks = max(1, math.ceil(n_baskets / (1 << BUCKET_BITS)))
        self.sets: DataFrame | None = None
        seq = F.monotonically_increasing_id()
        positioned = baskets.coalesce(n_tasks).withColumn("_seq", seq).select(
            *self.group_cols,
            "basket_id",
            "items",
            F.shiftright(F.col("_seq"), BUCKET_BITS).alias("bucket"),
            F.col("_seq").bitwiseAND(F.lit(BUCKET_MASK)).alias("pos"),
        )
        self.baskets = materialize(positioned) if keep_baskets else positioned
        g = self.group_cols
        held = self.baskets.select(*g, "bucket", "pos", F.explode("items").alias("item"))
        if items is not None:
            held = held.join(items, [*g, "item"], "left_semi")
        bitmaps = (
            held.groupBy(*g, "item", "bucket")
            .agg(F.bitmap_construct_agg("pos").alias("bitmap"))
            .select(*g, F.array("item").alias("part"), "bucket", "bitmap")
            .repartition(*g, "bucket")
        )
        self.bitmaps = materialize(bitmaps, keep_partitioning=True)

    def _parts(self, candidates: DataFrame, n_rows: int) -> Iterator[DataFrame]:
        """``candidates`` in parts small enough to broadcast, and enough of them to use every core."""
        per_core = math.ceil(n_rows * self.n_buckets / candidates.sparkSession.sparkContext.defaultParallelism)
        for part in chunks(candidates, "itemset", n_rows, min(BROADCAST_ROW_LIMIT, max(SMALLEST_PART, per_core))):
            yield F.broadcast(part)

    def _candidate_bitmaps(self, candidates: DataFrame, n_candidates: int, max_k: int) -> list[DataFrame]:
        """``(group..., itemset, bucket, bitmap)`` for each part of the candidates: baskets holding the whole set.

        Buckets in which some item of the set is missing give no row.
        """
        g = self.group_cols
        if self.sets is None:
            parts = candidates.select(*g, "itemset", F.explode("itemset").alias("item"))
            bitmaps = self.bitmaps.withColumn("item", F.get("part", 0))
            n_rows, on, needed = n_candidates * max(max_k, 1), "item", F.size("itemset")
        else:
            added = F.array_except("itemset", "parent")
            parts = candidates.select(*g, "itemset", F.explode(F.array("parent", added)).alias("part"))
            bitmaps = self.sets.union(self.bitmaps)
            n_rows, on, needed = n_candidates * 2, "part", F.lit(2)
        return [
            bitmaps.join(chunk, [*g, on])
            .groupBy(*g, "itemset", "bucket")
            .agg(F.count(F.lit(1)).alias("_m"), F.bitmap_and_agg("bitmap").alias("bitmap"))
            .where(F.col("_m") == needed)
            .drop("_m")
            for chunk in self._parts(parts, n_rows)
        ]

    def keep_sets(self, frequent: DataFrame, n_frequent: int, k: int) -> None:
        """Keep the bitmaps of a level's frequent sets, so that the next level builds on them.

        From then on candidates need their ``parent`` (see
        :func:`cobasket.operators.candidates.generate_candidates`) among
        ``frequent``, which holds ``(group..., itemset)`` of size ``k``.
        """
        if self.n_buckets < LEAST_BUCKETS_TO_KEEP:
            return
        # Every subset of a frequent set is frequent, so its first items are a set of the level below.
        sets = frequent.select(*self.group_cols, "itemset", F.slice("itemset", 1, k - 1).alias("parent"))
        bitmaps = _union(self._candidate_bitmaps(sets, n_frequent, k))
        self.sets = materialize(
            bitmaps.select(*self.group_cols, F.col("itemset").alias("part"), "bucket", "bitmap"), keep_partitioning=True
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        g = self.group_cols
        summed = counts.where(F.col("held") > 0).groupBy(*g, "itemset")
        return summed.agg(F.sum("held").cast("bigint").alias("support_count"))

    def support(self, candidates: DataFrame, n_candidates: int, max_k: int) -> DataFrame:
        """``(group..., itemset, support_count)`` for sets held by at least one basket."""
        per_bucket = _union(self._candidate_bitmaps(candidates, n_candidates, max_k))
        return self._summed(per_bucket.select(*self.group_cols, "itemset", F.bitmap_count("bitmap").alias("held")))

    def bucket_summaries(self, candidates: DataFrame, n_candidates: int, max_k: int) -> DataFrame:
        """``(group..., bucket, counts, kept)``: what a bucket tells about the candidates.

        ``counts`` holds ``(itemset, held)`` for each candidate, ``kept`` one
        bitmap of the baskets holding any of them, so the candidates' own
        bitmaps need not be kept.
        """
        found = F.collect_list(F.struct("itemset", F.bitmap_count("bitmap").alias("held"))).alias("counts")
        kept = F.bitmap_or_agg("bitmap").alias("kept")
        parts = self._candidate_bitmaps(candidates, n_candidates, max_k)
        return _union([part.groupBy(*self.group_cols, "bucket").agg(found, kept) for part in parts])

    def support_from(self, summaries: DataFrame) -> DataFrame:
        """:meth:`support` from :meth:`bucket_summaries`."""
        return self._summed(summaries.select(*self.group_cols, F.inline("counts")))

    def kept_bitmaps(self, summaries: DataFrame) -> DataFrame:
        """``(group..., bucket, kept)``: baskets holding at least one of the sets."""
        return summaries.groupBy(*self.group_cols, "bucket").agg(F.bitmap_or_agg("kept").alias("kept"))

    def kept_baskets(self, kept: DataFrame) -> DataFrame:
        """The baskets, unchanged, whose bit is set in ``kept``."""
        g = self.group_cols
        return (
            self.baskets.join(kept, [*g, "bucket"])
            .where(bit_is_set(F.col("kept"), F.col("pos")))
            .select(*g, "basket_id", "items")
        )

    @staticmethod
    def count_kept(kept: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """``(group..., n_baskets_kept)``."""
        return kept.groupBy(*group_cols).agg(
            F.sum(F.bitmap_count("kept")).cast("bigint").alias("n_baskets_kept")
        )


def count_support(
    baskets: DataFrame, candidates: DataFrame, group_cols: Sequence[str] = (), n_baskets: int | None = None
) -> DataFrame:
    """Baskets containing each candidate: ``(group..., itemset, support_count)``.

    Candidates may be any sets; those held by no basket give no row.
    ``n_baskets``, the number of baskets where it is known, saves counting them.
    """
    cands = materialize(candidates.select(*group_cols, "itemset").distinct())
    n, max_k = cands.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("itemset")), F.lit(0))).first()
    items = cands.select(*group_cols, F.explode("itemset").alias("item")).distinct()
    index = BasketIndex(baskets, group_cols, False, n_baskets, broadcast_if_small(items, n * max_k))
    return index.support(cands, n, max_k)


def anchor_sets(sets: DataFrame, baskets: DataFrame, group_cols: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """``(group..., itemset, anchor)`` with the item of each set that the fewest baskets hold, and the number of sets.

    A basket that holds a set holds its anchor, and rare anchors meet few baskets.
    """
    g = list(group_cols)
    held = baskets.select(*g, F.explode("items").alias("anchor")).groupBy(*g, "anchor").agg(F.count(F.lit(1)).alias("_n"))
    per_item = sets.select(*g, "itemset", F.explode("itemset").alias("anchor")).join(held, [*g, "anchor"], "left")
    rarest = F.min_by("anchor", F.struct(F.coalesce("_n", F.lit(0)), "anchor")).alias("anchor")
    return materialize_counted(per_item.groupBy(*g, "itemset").agg(rarest))


def _within(items: Column):
    return lambda itemset: F.forall(itemset, lambda x: F.array_contains(items, x))


def prune_baskets(
    baskets: DataFrame, candidates: DataFrame, group_cols: Sequence[str] = (), limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Transaction reduction: baskets, unchanged, that hold at least one candidate.

    Nothing is counted: a basket looks up the candidates anchored on each of
    its items and stops at the first one it holds.
    """
    g = list(group_cols)
    anchored, n = anchor_sets(candidates, baskets, g)
    exploded = baskets.select(*g, "basket_id", "items", F.explode("items").alias("anchor"))
    parts = []
    for chunk in chunks(anchored, "itemset", n, limit):
        per_anchor = chunk.groupBy(*g, "anchor").agg(F.collect_list("itemset").alias("_sets"))
        parts.append(exploded.join(F.broadcast(per_anchor), [*g, "anchor"]).where(F.exists("_sets", _within(F.col("items")))))
    return _union(parts).select(*g, "basket_id", "items").dropDuplicates([*g, "basket_id"])


def match_itemsets(baskets: DataFrame, candidates: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Set-containment join: one ``(basket_id, itemset)`` row per basket and contained set.

    Each candidate is anchored on its rarest item; a basket meets only the
    candidates anchored on one of its own items, then the rest of the set is
    checked against the basket's items.  Candidates are broadcast in checked
    chunks.
    """
    anchored, n = anchor_sets(candidates, baskets)
    exploded = baskets.select("basket_id", "items", F.explode("items").alias("anchor"))
    parts = [
        exploded.join(F.broadcast(chunk), "anchor").where(_within(F.col("items"))(F.col("itemset")))
        for chunk in chunks(anchored, "itemset", n, limit)
    ]
    return _union(parts).select("basket_id", "itemset")
