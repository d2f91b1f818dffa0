"""A Merkle tree over a data set: one digest for everything, and proofs for single documents.

Every document is a leaf.  The leaves of a source, in order of id, form a tree
in which 16 neighbours share a parent; the roots of the sources, in order of
name, form the tree above.  A document and the digests beside its way up (its
siblings) are enough to recompute the root, so a changed document shows.

Leaves are cut into aligned blocks of 4,096.  A block hashes its own part of the
tree.  For the part above, groups of up to 16 neighbouring subtrees swap their
roots round by round: each block sends its subtree's root to one block of every
other subtree and hashes the parent itself.  All blocks of a subtree do the same
work, but after the last round each one has the upper siblings of its leaves,
and nothing has to be passed down the tree again.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cobasket.llm.expressions import saved
from cobasket.llm.places import with_place
from cobasket.operators.sizing import broadcast_if_small

FAN_BITS = 4
FANOUT = 1 << FAN_BITS
BLOCK_LEVELS = 3
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is ``-``."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest_of(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a tree level by level, ``leaves`` first; a parent hashes up to 16 neighbours."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([digest_of("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def block_height(n_leaves: int, most: int) -> int:
    """Levels above the leaves inside a block of at most ``most`` levels, for a source of ``n_leaves``."""
    return min(most, ((n_leaves - 1).bit_length() + FAN_BITS - 1) // FAN_BITS)


def _swap(blocks: DataFrame, tree: Column, node: Column, lane: Column, width: Column, widest: Column) -> DataFrame:
    """One round: every block learns the roots beside its own and hashes their parent.

    A block is number ``lane`` of the ``width`` blocks below ``node``.  Blocks
    in the same lane of neighbouring nodes swap; a node with fewer blocks than
    the ``widest`` beside it sends one of them to several lanes.
    """
    own = F.struct("rank", "block", "n_leaves", "first_block", "subroot", "path", node.alias("node"), F.col("digest"))
    sent = blocks.select(
        tree.alias("tree"),
        F.shiftright(node, FAN_BITS).alias("parent"),
        F.struct(node.alias("node"), "digest").alias("root"),
        F.explode(F.sequence(lane, widest - 1, width)).alias("lane"),
        lane.alias("home"),
        own.alias("own"),
    )
    groups = sent.groupBy("tree", "parent", "lane").agg(
        F.sort_array(F.collect_list("root")).alias("run"),
        F.collect_list(F.when(F.col("lane") == F.col("home"), F.col("own"))).alias("members"),
    )

    def beside(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", lambda r: keep(r["node"], F.col("m.node"))), lambda r: r["digest"]), "")

    found = groups.select("run", F.explode("members").alias("m")).select(
        "m.*", beside(lambda a, b: a < b).alias("before"), beside(lambda a, b: a > b).alias("after")
    )
    return found.select(
        "rank",
        "block",
        "n_leaves",
        "first_block",
        "subroot",
        F.concat("path", F.array(F.struct("before", "after"))).alias("path"),
        F.sha2(F.concat("before", "digest", "after"), 256).alias("digest"),
    )


def _source_table(placed: DataFrame, block_size: int) -> DataFrame:
    """One row per source: its rank, its leaves and blocks, and the number of blocks before it."""
    sources = placed.groupBy(F.col("source").alias("of_source")).agg(F.count(F.lit(1)).alias("n_leaves"))
    sources = sources.withColumn("n_blocks", F.ceil(F.col("n_leaves") / block_size))
    in_order = Window.orderBy(F.asc_nulls_first("of_source"))
    return saved(
        sources.withColumn("rank", F.row_number().over(in_order).cast("long") - 1).withColumn(
            "first_block", F.sum("n_blocks").over(in_order) - F.col("n_blocks")
        ),
        "sources",
    )


def _upper_paths(blocks: DataFrame, sources: DataFrame, block_size: int) -> DataFrame:
    """``blocks`` (``rank, block, n_leaves, first_block, digest``) with ``subroot``, ``root`` and the ``path`` above the block."""
    n_sources, most = sources.agg(F.count(F.lit(1)), F.coalesce(F.max("n_blocks"), F.lit(0))).first()
    blocks = blocks.select("*", F.lit(None).cast("string").alias("subroot"), F.array().cast(PATH).alias("path"))
    n_blocks = F.ceil(F.col("n_leaves") / block_size)
    bits = 0
    while 1 << bits < most:
        size = F.lit(1 << bits).cast("long")
        node = F.shiftright("block", bits)
        eldest = F.shiftleft(F.shiftright("block", bits + FAN_BITS), bits + FAN_BITS)
        first = F.shiftleft(node, bits)
        active = n_blocks > size
        swapped = _swap(
            blocks.where(active), F.col("rank"), node, F.col("block") - first, F.least(size, n_blocks - first), F.least(size, n_blocks - eldest)
        )
        blocks = saved(swapped.unionByName(blocks.where(~active)), "swapped-roots")
        bits += FAN_BITS
    blocks = blocks.withColumn("subroot", F.col("digest"))
    bits = 0
    while 1 << bits < n_sources:
        node = F.shiftright("rank", bits)
        members = Window.partitionBy("node")
        nodes = sources.select("rank", node.alias("node"), "n_blocks", "first_block").select(
            F.col("rank").alias("of_rank"),
            F.shiftright("node", FAN_BITS).alias("parent"),
            F.min("first_block").over(members).alias("node_first"),
            F.sum("n_blocks").over(members).alias("width"),
        )
        nodes = nodes.withColumn("widest", F.max("width").over(Window.partitionBy("parent"))).drop("parent")
        lane = F.col("first_block") + F.col("block") - F.col("node_first")
        known = blocks.join(nodes, F.col("rank") == F.col("of_rank"))
        blocks = saved(_swap(known, F.lit(0), node, lane, F.col("width"), F.col("widest")), "swapped-roots")
        bits += FAN_BITS
    return blocks.withColumnRenamed("digest", "root")


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The tree over ``leaves`` and a proof for every document.

    ``leaves`` holds ``doc_id``, ``source``, ``leaf`` (see :func:`leaf_digest`)
    and ``received``, the digest of the same document as someone else has it.
    Returns ``doc_id``, ``leaf``, the ``subroot`` of its source, the ``root``,
    ``proof_sha256`` (a digest of all siblings from the leaf to the root, left
    to right), ``folded_root`` (what ``received`` and the siblings lead to) and
    ``verified`` (whether that is the root).  A task hashes blocks of
    ``16 ** block_levels`` documents.

    A null source is a source of its own and comes first, a null id comes first
    in its source.  Equal ids are ordered by leaf, and each row is a leaf.  A
    single document is its own root.  An empty table gives no rows.
    """
    kind = dict(leaves.dtypes)["doc_id"]
    narrow = saved(leaves.select("doc_id", "source", "leaf", "received"), "leaves")
    placed = with_place(narrow, ["source"], ["doc_id", "leaf"])
    sources = _source_table(placed, 1 << FAN_BITS * block_levels)
    leaves = saved(
        placed.join(broadcast_if_small(sources, sources.count()), F.col("source").eqNullSafe(F.col("of_source"))).select(
            "rank",
            F.shiftright("place", FAN_BITS * block_levels).alias("block"),
            "n_leaves",
            "first_block",
            "place",
            F.col("doc_id").cast("string").alias("doc_id"),
            "leaf",
            "received",
        ),
        "placed-leaves",
    )

    def hashed(block: pd.DataFrame) -> pd.DataFrame:
        levels = levels_above(block.sort_values("place")["leaf"].tolist(), block_height(int(block["n_leaves"].iloc[0]), block_levels))
        return block[["rank", "block", "n_leaves", "first_block"]].iloc[:1].assign(digest=levels[-1][0])

    blocks = leaves.groupBy("rank", "block").applyInPandas(hashed, "rank long, block long, n_leaves long, first_block long, digest string")
    upper = _upper_paths(saved(blocks, "block-roots"), sources, 1 << FAN_BITS * block_levels)

    def proven(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("place"), above.iloc[0]
        path = [(step["before"], step["after"]) for step in above["path"]]
        upper_siblings = "".join(before + after for before, after in path)
        levels = levels_above(block["leaf"].tolist(), block_height(int(above["n_leaves"]), block_levels))[:-1]
        proofs, folded = [], []
        for i, digest in enumerate(block["received"]):
            steps = []
            for level in levels:
                first = i - i % FANOUT
                steps.append(("".join(level[first:i]), "".join(level[i + 1 : first + FANOUT])))
                i //= FANOUT
            proofs.append(digest_of("".join(before + after for before, after in steps) + upper_siblings))
            for before, after in steps + path:
                digest = digest_of(before + digest + after)
            folded.append(digest)
        out = block[["doc_id", "leaf"]].assign(subroot=above["subroot"], root=above["root"], proof_sha256=proofs, folded_root=folded)
        return out.assign(verified=out["folded_root"] == out["root"])

    return (
        leaves.groupBy("rank", "block")
        .cogroup(upper.groupBy("rank", "block"))
        .applyInPandas(
            proven,
            "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
        )
        .withColumn("doc_id", F.col("doc_id").cast(kind))
    )
