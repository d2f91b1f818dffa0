"""Resharding: cheapest transfers, even shards, nothing lost."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from cobasket.llm.resharding import document_size, plan_transfers, reshard, with_slots


def test_transfers_move_as_little_as_possible():
    r = random.Random(2)
    for _ in range(30):
        held = [r.randint(0, 50) for _ in range(r.randint(1, 6))]
        room = [r.randint(0, 60) for _ in range(r.randint(1, 6))] + [sum(held)]
        flow = plan_transfers(held, room)
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(len(held))] == held
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= room[k] for k in range(len(room)))
        assert sum(n for (i, j), n in flow.items() if i == j) == sum(min(a, b) for a, b in zip(held, room))


def sizes_by_shard(rows):
    sizes = collections.Counter()
    for r in rows:
        sizes[r["shard"]] += len((r["text"] or "").encode()) + 1
    return sizes


@pytest.mark.parametrize("before,after", [(1, 5), (3, 5), (9, 4)])
def test_shards_are_even_and_nothing_is_lost(spark, before, after):
    r = random.Random(before)
    # Made-up rows, some of them repeated, without an id or without a text.
    rows = [(i if i % 50 else None, "é" * r.randint(0, 90) if i % 40 else None, min(i % (before + 2), before - 1)) for i in range(3000)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, shard int").withColumns({"_rows": F.lit(1), "size": F.lit("x")})
    got = reshard(docs, after).collect()
    assert collections.Counter((x["doc_id"], x["text"]) for x in got) == collections.Counter(x[:2] for x in rows + rows[:20])
    sizes = sizes_by_shard(got)
    assert set(sizes) == set(range(after)) and max(sizes.values()) - min(sizes.values()) <= 400


def test_shards_that_keep_their_size_keep_their_files(spark, scratch):
    text = F.repeat(F.lit("x"), F.element_at(F.array(F.lit(99), F.lit(33), F.lit(165)), (F.col("id") % 3 + 1).cast("int")))
    docs = spark.range(900).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 3).cast("int").alias("shard"))
    docs.write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    after = reshard(docs, 3)
    names = collections.defaultdict(list)
    for r in after.select("shard", F.input_file_name().alias("file")).distinct().collect():
        names[r["shard"]].append(r["file"])
    # The first shard has a third of all bytes already.
    assert all(scratch in name for name in names[0]) and not any(scratch in name for name in names[1] + names[2])
    assert after.count() == 900


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 9 > 0, F.col("id")).alias("doc_id"), (F.col("id") % 7 % 4).cast("int").alias("shard"))
    placed = with_slots(rows).collect()
    for shard in range(4):
        own = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert own == list(range(len(own)))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, shard int")
    assert with_slots(reshard(none, 4).select("doc_id", document_size().alias("size"), "shard")).count() == 0
