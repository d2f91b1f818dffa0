"""Near copies by the Jaccard similarity of their word shingles, exactly.

Equal sets are one class from the start.  Classes that may be similar meet
under a shared key, in one of two ways:

* light (small) sets are keyed by every subset that remains after dropping as
  many elements as the threshold allows, so similar sets share the subset they
  have in common;
* heavy (large) sets are entered in inverted lists.  Elements have a global
  order, frequent ones last, and a list holds the sets in which the same two
  elements follow each other; a set is entered under its first pairs, as many
  as guarantee that similar sets share one.

The boundary is the set size at which the estimated number of entries is
lowest.  The smallest class of a list is its centre; a class is compared with
the whole group around each of its centres, once, and a group reports only
links that join something new.  A large group is cut into tiles of bounded size.

Before any set is sent, groups are thinned by sketches: elements counted in 256
bins.  Two sets differ by at least as many elements as their bins do, so a class
whose bins are too far from all others in the group has no similar set there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.llm.components import components
from cobasket.llm.expressions import numbered, saved, without
from cobasket.llm.shingles import mix, shingle_sets
from cobasket.operators.sizing import broadcast_if_small, chunks

FREQUENT_SHARE = 0.001  # of the documents; at most average set size / share elements are frequent
LARGEST_LIGHT = 29  # sizes considered for the boundary
SMALLEST_HEAVY = 5  # below, similar sets need not have a pair in common
LIST_COST = 4.0  # of an inverted-list entry against a subset entry, which costs no sorting
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
PAIR = np.uint64(0xD6E8FEB86659FD93)
TILE = 1000  # classes of a group in one task, twice
BINS = 256


def droppable(size: int, percent: int) -> int:
    """Elements that a set may have outside its overlap with a similar one."""
    return size * (100 - percent) // 100


def list_entries(size: int, percent: int) -> int:
    """Pairs under which a large set is entered.

    Between common elements that follow each other lies at most one gap for
    every element that only one set has, and of these at most twice the
    droppable share come before the first pair without a gap.
    """
    return size * 2 * (100 - percent) // 100 + 1


def choose_boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest light size with the fewest estimated entries, from the number of sets of each size."""

    def cost(boundary: int) -> float:
        reach = boundary * 100 // percent
        light = sum(n * sum(comb(s, d) for d in range(droppable(s, percent) + 1)) for s, n in sizes.items() if s <= reach)
        return light + LIST_COST * sum(n * list_entries(s, percent) for s, n in sizes.items() if s > boundary)

    return min(range(SMALLEST_HEAVY - 1, LARGEST_LIGHT + 1), key=cost)


def set_keys(own: np.ndarray, frequent: np.ndarray, boundary: int, percent: int) -> list[int]:
    """Keys under which a set meets every similar set."""
    size = len(own)
    drop = droppable(size, percent)
    keys: list[np.ndarray] = []
    if size <= boundary * 100 // percent:
        mixed = mix(own)
        whole = mixed.sum(dtype=np.uint64)
        gone = [[mixed[list(c)].sum(dtype=np.uint64) for c in combinations(range(size), d)] for d in range(drop + 1)]
        keys.append(mix(whole - np.array([g for level in gone for g in level], dtype=np.uint64)))
    if size > boundary:
        at = np.searchsorted(frequent, own)
        late = (frequent[np.minimum(at, len(frequent) - 1)] == own) if len(frequent) else np.zeros(size, dtype=bool)
        ordered = np.concatenate((own[~late], own[late]))[: list_entries(size, percent) + 1]
        keys.append(mix(ordered[:-1] * PAIR + ordered[1:]))
    return np.concatenate(keys).view(np.int64).tolist()


def sketch(own: np.ndarray) -> bytes:
    """How many elements of a set fall into each bin, one byte a bin (255: that many or more)."""
    counts = np.bincount((own & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_have_partner(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set whether another one may be similar, by size and bins; never false for similar sets."""
    found = np.zeros(len(sizes), dtype=bool)
    for i in range(len(sizes)):
        if found[i]:
            continue
        near = np.flatnonzero(np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent)
        apart = np.abs(sketches[near] - sketches[i]).sum(axis=1, dtype=np.int64)
        close = near[apart * (100 + percent) <= (sizes[near] + sizes[i]) * (100 - percent)]
        if len(close) > 1:  # the set itself is always there
            found[close] = True
    return found


def _frequent_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Shingles in many documents of some part of the input, with the sizes of all sets.

    Returns ``shingle, n``; rows with a null shingle count sets by ``size``.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], width))
            sizes, n_sets = np.unique([len(s) for s in sets], return_counts=True)
            yield pd.DataFrame({"shingle": None, "size": sizes, "n": n_sets})
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.zeros(0, np.uint64),) * 2
            many = n >= max(4, FREQUENT_SHARE * len(sets))
            yield pd.DataFrame({"shingle": found[many].view(np.int64), "size": 0, "n": n[many]})

    parts = docs.select("text").mapInPandas(counted, "shingle long, size long, n long")
    return parts.groupBy("shingle", "size").agg(F.sum("n").alias("n"))


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, signature, sketch``; equal sets have equal signatures."""

    def profiled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (len(s), hashlib.md5(s.tobytes()).digest(), sketch(s)) if len(s) else (0, None, None)
                for s in shingle_sets(batch["text"], width)
            ]
            out = pd.DataFrame(rows, columns=["n_shingles", "signature", "sketch"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(
        profiled, "doc_id long, n_shingles long, signature binary, sketch binary"
    )


def _of_classes(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """``doc_id, text`` of the documents in ``classes``, whose ids are sent to the texts in parts that fit."""
    texts = docs.select("doc_id", "text")
    parts = [texts.join(F.broadcast(c), "doc_id", "left_semi") for c in chunks(classes, "doc_id", classes.count())]
    return reduce(DataFrame.unionByName, parts)


def _keys(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, keys`` of the documents in ``classes``.

    A set has many keys, which together are as large as the texts: they are
    made where they are dealt out and never written.
    """
    counts = saved(_frequent_shingles(docs, width), "shingle-counts")
    sizes = {r["size"]: r["n"] for r in counts.where("shingle is null").select("size", "n").collect()}
    least = max(4, FREQUENT_SHARE * sum(sizes.values()))
    often = counts.where(F.col("shingle").isNotNull() & (F.col("n") >= least)).select("shingle").toPandas()
    frequent = np.sort(often["shingle"].to_numpy(dtype=np.int64).view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast((frequent, choose_boundary(sizes, percent)))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequent, boundary = shared.value
        for batch in batches:
            keys = [set_keys(s, frequent, boundary, percent) for s in shingle_sets(batch["text"], width)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "keys": keys})

    return _of_classes(docs, classes).mapInPandas(keyed, "doc_id long, keys array<long>")


def _centres(keyed: DataFrame) -> DataFrame:
    """``centre, doc_id``: each class with the centres of its lists, the centre itself included."""
    # Dealt once by key: finding the lists and joining them both use that exchange.
    entries = keyed.select("doc_id", F.explode("keys").alias("key")).repartition("key")
    lists = entries.groupBy("key").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
    return entries.join(lists.where("centre < last").drop("last"), "key").select("centre", "doc_id").distinct()


def link_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a group.

    Sets similar to the first one are joined to it.  Each set that is still
    apart from it is then compared with all; only links that join two parts are
    returned.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    held = np.zeros(len(element) + 1, dtype=np.int64)
    part = np.arange(n)
    links: list[tuple[int, int]] = []

    def scan(i: int) -> None:
        own = element[offsets[i] : offsets[i + 1]]
        held[own] = 1
        common = np.add.reduceat(held[element], offsets[:-1])
        held[own] = 0
        similar = common * 100 >= percent * (sizes + sizes[i] - common)
        for j in np.flatnonzero(similar):
            if part[j] != part[i]:
                part[part == part[j]] = part[i]
                links.append((int(ids[i]), int(ids[j])))

    scan(0)
    for i in range(1, n):
        if part[i] != part[0]:
            scan(i)
    return links


def _tiles(members: DataFrame, tile: int) -> DataFrame:
    """``centre, i, j, doc_id``: a group of n classes is cut into chunks; tile (i, j) compares chunk i with chunk j."""
    chunks = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda j: F.struct(F.least(F.col("own"), j).alias("i"), F.greatest(F.col("own"), j).alias("j")),
    )
    return (
        members.join(chunks, "centre")
        .withColumn("own", own)
        .select("centre", "doc_id", F.explode(others).alias("tile"))
        .select("centre", "tile.*", "doc_id")
    )


def _thinned(members: DataFrame, profiles: DataFrame, percent: int, tile: int) -> DataFrame:
    """``members`` without the classes that have no similar set in the group, as far as sketches tell."""

    def thinned(group: pa.Table) -> pa.Table:
        bins = np.frombuffer(b"".join(group["sketch"].to_pylist()), dtype=np.uint8).reshape(-1, BINS).astype(np.int16)
        keep = may_have_partner(group["n_shingles"].to_numpy(), bins, percent)
        return group.select(["centre", "doc_id"]).filter(pa.array(keep))

    sketches = profiles.select("doc_id", "n_shingles", "sketch")
    tiles = _tiles(members, tile).join(sketches, "doc_id").groupBy("centre", "i", "j")
    return tiles.applyInArrow(thinned, "centre long, doc_id long").distinct()


def similar_links(
    docs: DataFrame, profiles: DataFrame, classes: DataFrame, width: int, percent: int, tile: int = TILE
) -> DataFrame:
    """``a, b``: enough links to connect all similar ``classes``, given by the ``doc_id`` of one document each."""
    groups = saved(_centres(_keys(docs, classes, width, percent)), "similar-groups")
    members = saved(_thinned(groups, profiles, percent, tile), "thinned-groups")
    needed = members.select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_small(needed, needed.count()), "doc_id", "left_semi")

    def shingled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], width)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "elements": sets})

    sets = texts.mapInPandas(shingled, "doc_id long, elements binary")

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by("doc_id")
        arrays = [np.frombuffer(b, dtype=np.uint64) for b in group["elements"].to_pylist()]
        links = link_group(group["doc_id"].to_numpy(), arrays, percent)
        return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=LINKS)

    return _tiles(members, tile).join(sets, "doc_id").groupBy("centre", "i", "j").applyInArrow(linked, "a long, b long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of at least ``percent`` in 100, which must be 75 or more; ``component_id`` is the
    smallest ``doc_id`` that links lead to.  A null text or one without words
    has no shingles and stands alone; one with fewer words is a single shingle.
    ``doc_id`` must be an integer without repeats.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must lie between 75 and 100")
    profiles = saved(_profiles(docs, width), "shingle-profiles")
    of_set = profiles.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first"))
    of_set = saved(of_set, "shingle-sets")
    classes = of_set.select(F.col("first").alias("doc_id"))
    linked = components(similar_links(docs, profiles, classes, width, percent))
    named = of_set.join(linked.withColumnRenamed("node", "first"), "first", "left").select(
        "signature", F.coalesce("component", "first").alias("component_id")
    )
    return profiles.select("doc_id", "n_shingles", "signature").join(named, "signature", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, the first in the table.

    Repeated rows are copies of each other; ``doc_id`` is not looked at.
    """
    rows = numbered(docs)
    grouped = near_copies(rows.select(F.col("row").alias("doc_id"), "doc.text"), width, percent)
    return without(rows, grouped.where("component_id != doc_id").withColumnRenamed("doc_id", "row"))
