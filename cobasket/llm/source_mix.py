"""Mix sources to target weights, to the word.

Each source has a target number of words: its share by weight, but no more than
``repeats`` times what it holds.  Whole passes over a source cover most of its
target.  For the budget that is left, documents are chosen by length: a table of
how many documents have each length is all that the choice needs.  Every length
gives about the same share of its documents, and a bounded knapsack over what is
left picks the lengths that make up the last words.  Which documents of a length
are taken is decided by a seeded hash, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved
from cobasket.llm.places import with_place
from cobasket.operators.sizing import broadcast_if_small

WEIGHTS = (5, 2, 1)
REPEATS = 3
SEED = 13
WORD = r"[^\x20\x09-\x0D]+"


def share_out(held: Sequence[int], weights: Sequence[float], repeats: int = REPEATS) -> list[float]:
    """A target for each source: shares of everything held by weight, none above ``repeats`` times its own.

    What a source can't use goes to the others by weight.
    """
    targets: dict[int, float] = {}
    open_to_more = set(range(len(held)))
    while open_to_more:
        rest = sum(held) - sum(targets.values())
        unit = rest / sum(weights[i] for i in open_to_more)
        full = {i for i in open_to_more if weights[i] * unit > repeats * held[i]}
        for i in full or open_to_more:
            targets[i] = float(repeats * held[i]) if full else weights[i] * unit
        open_to_more -= full or open_to_more
    return [targets[i] for i in range(len(held))]


def nearest_sum(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest to ``budget``.

    A bounded knapsack: for every sum up to the budget and one more document,
    the step that first reached it is kept.  Documents without words are never taken.
    """
    taken = np.zeros(len(lengths), dtype=np.int64)
    useful = np.flatnonzero((lengths > 0) & (counts > 0))
    if budget <= 0 or not len(useful):
        return taken
    reached_by = np.full(budget + int(lengths[useful].max()) + 1, -1, dtype=np.int32)
    reached_by[0] = 0
    steps = [(0, 0)]
    for i in useful[np.argsort(-lengths[useful])]:
        left, n = int(counts[i]), 1
        while left and reached_by[budget] < 0:
            n = min(n, left)
            words = n * int(lengths[i])
            if words >= len(reached_by):
                break
            new = np.flatnonzero((reached_by[:-words] >= 0) & (reached_by[words:] < 0)) + words
            reached_by[new] = len(steps)
            steps.append((i, n))
            left, n = left - n, 2 * n
    sums = np.flatnonzero(reached_by >= 0)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, n = steps[reached_by[at]]
        taken[i] += n
        at -= n * int(lengths[i])
    return taken


def choose_by_length(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length for ``budget`` words of a source that holds more."""
    total, longest = int((lengths * counts).sum()), int(lengths.max(initial=0))
    if 2 * budget > total:
        # What stays out is then the smaller choice.
        return counts - choose_by_length(lengths, counts, total - budget)
    share = max(0.0, (budget - longest) / total) if total else 0.0
    # Rounded along the lengths, so that the parts lost by rounding don't add up.
    even = np.diff(np.floor(np.cumsum(counts) * share), prepend=0).astype(np.int64)
    return even + nearest_sum(lengths, counts - even, budget - int((lengths * even).sum()))


def plan_source(lengths: np.ndarray, counts: np.ndarray, target: float, repeats: int) -> np.ndarray:
    """How many copies a source gives of all its documents of each length together.

    All documents are taken equally often, some once more.  Only where a few
    very long ones keep that from meeting the target, each is taken 0 to
    ``repeats`` times as it fits.
    """
    held, target = int((lengths * counts).sum()), round(target)
    passes = min(target // held, repeats) if held else 0
    best, missed = counts * 0, target
    for all_take, some_take in ((passes, min(1, repeats - passes)), (0, repeats)):
        copies = counts * all_take + choose_by_length(lengths, counts * some_take, target - all_take * held)
        off = abs(target - int((lengths * copies).sum()))
        if off < missed:
            best, missed = copies, off
        if not missed:
            break
    return best


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id, source, text``).

    Returns ``doc_id, source, size`` (words), ``source_size``, ``target`` (words
    of the source in the mix) and ``copies``, from 0 to ``repeats``.  Sources in
    order of name, a null one last, take the ``weights`` in turn.  A null or
    empty text has no words.  Equal ids are documents of their own.  An empty
    table gives no rows.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = saved(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    lengths = saved(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "length-counts")
    held = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    # One number per source reaches the driver.
    held = sorted(held.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = share_out([r["source_size"] for r in held], [weights[i % len(weights)] for i in range(len(held))], repeats)
    table = docs.sparkSession.createDataFrame(
        [(r["source"], r["source_size"], t) for r, t in zip(held, targets)], "of_source string, source_size long, target double"
    )

    def planned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        copies = plan_source(rows["size"].to_numpy(), rows["n"].to_numpy(), float(rows["target"].iloc[0]), repeats)
        return rows[["source", "size", "source_size", "target", "n"]].assign(copies=copies)

    plan = (
        lengths.join(broadcast_if_small(table, len(held)), F.col("source").eqNullSafe(F.col("of_source")))
        .groupBy("source")
        .applyInPandas(
            planned, "source string, size long, source_size long, target double, n long, copies long"
        )
    )
    plan = saved(plan.withColumnsRenamed({"source": "of_source", "size": "of_size"}), "mix-plan")
    placed = with_place(sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")), ["source", "size"], ["draw", "doc_id"])
    same = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("size") == F.col("of_size"))
    # The first documents of a length take what doesn't go evenly into all of them.
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("place") < F.col("copies") % F.col("n")).cast("long")
    return placed.join(broadcast_if_small(plan, plan.count()), same).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )
