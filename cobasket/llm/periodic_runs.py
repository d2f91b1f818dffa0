"""Periodic runs: stretches of text that say the same few words again and again.

A run is a stretch of words that repeats with a period of ``q`` words at least
four times over and can't be made longer.  Periods are searched one octave at a
time, from ``b`` to ``2 b - 1`` words.  For each octave a text is cut into tiles
that overlap, one at every multiple of ``b``.  A tile is solved on its own: how
far do the words from its boundary on agree with those ``q`` words later, and how
far do those before it (the values of the Z-function at ``q`` in both
directions)?  Larger octaves have larger tiles but fewer of them, so the work
grows with the length of a text times its logarithm, whatever it repeats.

A tile knows only its fragment of a run.  Fragments are sent by document and
period and joined where they overlap by a period or more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved, split_words
from cobasket.llm.shingles import mix
from cobasket.operators.sizing import broadcast_if_small

LEAST_WORDS = 6
LEAST_PERIODS = 4
SLICE_WORDS = 200_000  # words solved at once
ODD = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start:long,length:long,period:long>>"


def solve_octave(words: np.ndarray, hashes: np.ndarray, b: int, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragments with periods of ``b`` to ``2 b - 1`` in the first ``n`` words: ``period, start, end``.

    ``hashes[i]`` stands for the ``2 b`` words from ``i`` on.  Every run holds a
    boundary from which that many words come again ``q`` words later.
    """
    rows = min(n // b + 1, len(hashes) // b - 1)
    anchors = hashes[: rows * b : b]
    hits = np.flatnonzero(hashes[b : b + rows * b].reshape(rows, b) == anchors[:, None])
    row, q = hits // b, b + hits % b
    # Where two periods of an octave fit, a smaller one does too and its own octave finds the run.
    alone = np.flatnonzero(np.diff(row, prepend=-1).astype(bool) & np.diff(row, append=-1).astype(bool))
    q, at = q[alone], row[alone] * b
    for parts in (2, 3):
        whole = (q % parts == 0) & (hashes[at] == hashes[at + q // parts])
        q, at = q[~whole], at[~whole]
    before, after = np.arange(-1, -b - 1, -1), np.arange(2 * b, 3 * b)
    reach = [np.minimum.accumulate(words[at[:, None] + side] == words[(at + q)[:, None] + side], axis=1).sum(axis=1) for side in (before, after)]
    return q, at - reach[0], at + q + 2 * b + reach[1]


def find_fragments(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``text, period, start, end`` of the fragments in texts given as word numbers, octave by octave."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    longest = len(texts[order[0]])
    # Longest texts first, so that an octave needs the first part only.  Signs that occur once keep texts apart.
    margin = longest // 2 + 4
    gaps = -1 - np.arange(len(texts) + 3 * margin)
    pieces, starts, at = [gaps[:margin]], [], margin
    for k, i in enumerate(order):
        pieces += [texts[i], gaps[margin + k : margin + k + 1]]
        starts.append(at)
        at += len(texts[i]) + 1
    words = np.concatenate([*pieces, gaps[margin + len(texts) :]])
    starts, lengths = np.array(starts), np.array([len(texts[i]) for i in order])
    hashes, b = mix(words.astype(np.uint64)), 1
    while LEAST_PERIODS * b <= longest:
        hashes = mix(hashes[:-b] * ODD + hashes[b:])
        last = np.searchsorted(-lengths, -LEAST_PERIODS * b, side="right") - 1
        q, start, end = solve_octave(words, hashes, b, int(starts[last] + lengths[last]))
        text = np.searchsorted(starts, start, side="right") - 1
        yield np.array(order)[text], q, start - starts[text], end - starts[text]
        b *= 2


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs`` for the documents of ``docs`` (``doc_id, text``) that have any.

    ``runs`` holds ``start`` (number of the first word), ``length`` and
    ``period``, the smallest one, by start and then period.  Words are separated
    by ASCII white space and compared exactly.  A run has at least six words and
    four periods.  A null text has no words.  ``doc_id`` must be unique.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts, size = [], [], 0
            known: defaultdict[bytes, int] = defaultdict(lambda: len(known))
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = (text or "").encode().split()
                if len(words) >= LEAST_WORDS:
                    ids.append(doc_id)
                    texts.append(np.array([known[w] for w in words]))
                    size += len(words)
                if size >= SLICE_WORDS:
                    yield from rows_of(ids, texts)
                    ids, texts, size = [], [], 0
                    known.clear()
            if texts:
                yield from rows_of(ids, texts)

    def rows_of(ids: list, texts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        names = pd.Series(ids)
        for text, period, start, end in find_fragments(texts):
            if len(text):
                yield pd.DataFrame({"doc_id": names.iloc[text].to_numpy(), "period": period, "start": start, "end": end})

    fragments = docs.select("doc_id", "text").mapInPandas(solved, f"doc_id {kind}, period long, start long, end long")
    in_order = Window.partitionBy("doc_id", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (reached - F.col("start") < F.col("period"))).cast("long")
    joined = (
        fragments.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(in_order))
        .groupBy("doc_id", "period", "run")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    )
    smallest = joined.groupBy("doc_id", "start", "length").agg(F.min("period").alias("period"))
    runs = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    return smallest.groupBy("doc_id").agg(runs.alias("runs")).select(
        "doc_id", F.transform("runs", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS).alias("runs")
    )


def kept_words(text: str, starts: np.ndarray, lengths: np.ndarray, periods: np.ndarray) -> str:
    """The words of ``text`` without what runs repeat, joined by spaces."""
    words = text.encode().split()
    # +1 where a repeated part begins, -1 where it ends.
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts + periods, 1)
    np.add.at(edges, starts + lengths, -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (see :func:`find_runs`; empty for documents without any) and their texts collapsed.

    Every run keeps its first period.  The words that stay are joined by single
    spaces; a null text becomes an empty one.
    """
    runs = saved(find_runs(docs).withColumnRenamed("doc_id", "_of"), "periodic-runs")

    @F.pandas_udf("string")
    def collapsed(text: pd.Series, starts: pd.Series, lengths: pd.Series, periods: pd.Series) -> pd.Series:
        rows = zip(text, starts, lengths, periods)
        return pd.Series([None if s is None else kept_words(t, s, n, p) for t, s, n, p in rows], dtype=object)

    own = docs.drop("runs").join(broadcast_if_small(runs, runs.count()), F.col("doc_id") == F.col("_of"), "left")
    # Only texts with runs are sent to be collapsed.
    text = F.when(F.col("runs").isNotNull(), F.col("text"))
    text = collapsed(text, F.col("runs.start"), F.col("runs.length"), F.col("runs.period"))
    return (
        own.withColumn("text", F.coalesce(text, F.array_join(split_words(F.col("text")), " ")))
        .withColumn("runs", F.coalesce("runs", F.array().cast(RUNS)))
        .drop("_of")
    )
