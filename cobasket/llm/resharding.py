"""Move documents between shards so that each new shard has its size, moving as few bytes as possible.

Which shard gives how many bytes to which other is a minimum-cost flow from
what the shards hold to what they may hold; it needs the shard sizes only.  The
flow is then filled with whole blocks of documents.  A block holds documents of
one shard and of about the same size, so there are large blocks for most of a
transfer and small ones for its end.  How many blocks there are does not depend
on the number of documents; the table of those that move goes to every task, and
no text is shuffled.  Shards that neither give nor take keep their files.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.places import with_place
from cobasket.session import run_folder

PIECES = 64  # blocks of a shard for documents of one size class; there are 40 classes at most


def plan_transfers(held: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes that go from old shard ``i`` to new shard ``j``; ``(i, i)`` is what stays.

    Successive cheapest paths: a byte that stays costs nothing, one that moves
    costs one.  ``capacity`` must have room for everything; old and new shards
    may differ in number.  Raises ValueError if the room does not suffice.
    """
    if sum(capacity) < sum(held):
        raise ValueError("the new shards are too small together")
    supply, room = list(held), list(capacity)
    flow: dict[tuple[int, int], int] = {}
    old, new = range(len(held)), range(len(capacity))
    while any(supply):
        cost = {("old", i): 0 for i in old if supply[i]}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for i in old:
                for j in new:
                    price = int(i != j)
                    a, b = ("old", i), ("new", j)
                    if a in cost and cost[a] + price < cost.get(b, math.inf):
                        cost[b], came[b], changed = cost[a] + price, a, True
                    if b in cost and flow.get((i, j)) and cost[b] - price < cost.get(a, math.inf):
                        cost[a], came[a], changed = cost[b] - price, b, True
        node = min((("new", j) for j in new if room[j] and ("new", j) in cost), key=cost.__getitem__)
        path = [node]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [flow[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min(supply[path[0][1]], room[node[1]], *back)
        for a, b in steps:
            edge, sign = ((a[1], b[1]), 1) if a[0] == "old" else ((b[1], a[1]), -1)
            flow[edge] = flow.get(edge, 0) + sign * amount
        supply[path[0][1]] -= amount
        room[node[1]] -= amount
    return {edge: n for edge, n in sorted(flow.items()) if n}


def even_capacities(total: int, shards: int) -> list[int]:
    """``total`` bytes over ``shards``, at most one byte apart."""
    return [total // shards + (i < total % shards) for i in range(shards)]


def document_size() -> Column:
    """UTF-8 bytes of ``text`` (none if null) plus one, so that every document counts."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def fill_transfers(blocks: dict[tuple[int, int], int], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The new shard of every block (old shard and number, with its bytes), as near to ``flow`` as blocks allow.

    Blocks go, largest first, to where most bytes are still missing.
    """
    missing: dict[int, dict[int, int]] = defaultdict(dict)
    for (old, new), n in flow.items():
        missing[old][new] = n
    targets = {}
    for (old, block), n in sorted(blocks.items(), key=lambda b: (-b[1], b[0])):
        new = max(missing[old], key=lambda j: (missing[old][j], j == old, -j))
        missing[old][new] -= n
        targets[old, block] = new
    return targets


def reshard(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` (with ``text`` and the present ``shard``, from 0) spread over ``shards`` shards of nearly equal size.

    Documents of shards that change are written to new files,
    ``shard=<n>/``; all others are returned from where they are.  Any column may
    be null but ``shard``; rows are never matched by id, so repeated rows stay as
    they are.  An empty table stays empty.
    """
    size, own = document_size(), [c for c in docs.columns if c != "shard"]
    piece = F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in own]), F.lit(PIECES))
    block = (F.floor(F.log2(size)) * PIECES + piece).cast("int")
    sizes = docs.groupBy("shard", block.alias("block")).agg(F.sum(size).alias("bytes"))
    blocks = {(r["shard"], r["block"]): r["bytes"] for r in sizes.collect()}
    held = [0] * max([shards, *[shard + 1 for shard, _ in blocks]])
    for (shard, _), n in blocks.items():
        held[shard] += n
    targets = fill_transfers(blocks, plan_transfers(held, even_capacities(sum(held), shards)))
    moves = [(old, number, new) for (old, number), new in targets.items() if old != new]
    if not moves:
        return docs.select(*own, "shard")
    changed = sorted({old for old, _, _ in moves} | {new for _, _, new in moves})
    table = docs.sparkSession.createDataFrame(moves, "_old int, _block int, _new int")
    affected = F.col("shard").isin(changed)
    moved = docs.where(affected).join(F.broadcast(table), (F.col("shard") == F.col("_old")) & (block == F.col("_block")), "left")
    moved = moved.select(*own, F.coalesce("_new", "shard").cast("int").alias("shard"))
    path = run_folder(docs.sparkSession, "shards")
    moved.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(moved.schema).parquet(path)
    if len(changed) == len(held):
        return written
    return written.unionByName(docs.where(~affected).select(*own, F.col("shard").cast("int")))


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id, shard`` and a few narrow columns) with ``slot``, the place within the shard, from 0 without gaps."""
    return with_place(rows, ["shard"], ["doc_id"]).withColumnRenamed("place", "slot")
