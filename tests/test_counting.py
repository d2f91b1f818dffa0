"""Support counting on bitmaps of the level below, pruning and containment, against brute force."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cobasket.operators import counting
from cobasket.operators.baskets import build_baskets
from cobasket.operators.counting import BasketIndex, anchor_sets, match_itemsets, prune_baskets
from cobasket.operators.materialize import ADAPTIVE, materialize
from cobasket.operators.mining import mine_itemsets

SETS = "itemset ARRAY<LONG>"


@pytest.fixture(scope="module")
def held():
    """Made-up baskets: item ``i`` is in fewer of them the larger it is, and 1, 2 and 3 come together."""
    r = random.Random(8)
    held = {b: {i for i in range(1, 9) if r.random() < 1 / i**0.5} for b in range(400)}
    return {b: items | ({1, 2, 3} if b % 3 == 0 else set()) for b, items in held.items() if items}


@pytest.fixture(scope="module")
def tx(spark, held):
    return materialize(spark.createDataFrame([(b, i) for b, items in held.items() for i in items], "basket_id LONG, item LONG"))


def brute_sets(held, cutoff):
    counts = {}
    for k in range(1, 9):
        for s in itertools.combinations(range(1, 9), k):
            n = sum(items.issuperset(s) for items in held.values())
            if n / len(held) > cutoff:
                counts[s] = n
    return counts


@pytest.mark.parametrize("track", [False, True])
def test_levels_built_on_kept_bitmaps_equal_brute_force(spark, tx, held, monkeypatch, track):
    monkeypatch.setattr(counting, "LEAST_BUCKETS_TO_KEEP", 1)
    result = mine_itemsets(tx, 0.1, track_levels=track)
    want = brute_sets(held, 0.1)
    assert max(map(len, want)) >= 4
    assert {tuple(r["itemset"]): r["support_count"] for r in result.itemsets.collect()} == want
    if track:
        for r in result.summary().collect():
            kept = {b for b, items in held.items() if any(items.issuperset(s) for s in candidates_of(want, r["k"]))}
            assert r["k"] == 1 or (r["n_candidates"], r["n_baskets_kept"]) == (len(candidates_of(want, r["k"])), len(kept))


def candidates_of(frequent, k):
    below = [set(s) for s in frequent if len(s) == k - 1]
    return {tuple(sorted(a | b)) for a in below for b in below if len(a | b) == k}


def test_grouped_levels_on_kept_bitmaps(spark, tx, held, monkeypatch):
    monkeypatch.setattr(counting, "LEAST_BUCKETS_TO_KEEP", 1)
    result = mine_itemsets(tx.withColumn("half", F.col("basket_id") % 2), 0.15, group_cols=["half"])
    got = {(r["half"], *r["itemset"]): r["support_count"] for r in result.itemsets.collect()}
    want = {}
    for half in (0, 1):
        want |= {(half, *s): n for s, n in brute_sets({b: i for b, i in held.items() if b % 2 == half}, 0.15).items()}
    assert got == want


def test_groups_from_another_table_on_kept_bitmaps(spark, tx, held, monkeypatch):
    monkeypatch.setattr(counting, "LEAST_BUCKETS_TO_KEEP", 1)
    halves = spark.createDataFrame([(b, b % 2) for b in held], "basket_id LONG, half INT")
    joined = tx.join(halves.where("half is not null"), "basket_id")
    result = mine_itemsets(joined, 0.15, group_cols=["half"])
    got = {(r["half"], *r["itemset"]): r["support_count"] for r in result.itemsets.collect()}
    want = {}
    for half in (0, 1):
        want |= {(half, *s): n for s, n in brute_sets({b: i for b, i in held.items() if b % 2 == half}, 0.15).items()}
    assert got == want


def test_a_candidate_takes_two_bitmaps_and_no_shuffle(spark, tx, monkeypatch):
    monkeypatch.setattr(counting, "LEAST_BUCKETS_TO_KEEP", 1)
    index = BasketIndex(build_baskets(tx), keep_baskets=False)
    index.keep_sets(spark.createDataFrame([([1, 2, 3],), ([2, 3, 4],)], SETS), 2, 3)
    candidates = spark.createDataFrame([([1, 2, 3, 4], [1, 2, 3])], "itemset ARRAY<LONG>, parent ARRAY<LONG>")
    per_bucket = index._candidate_bitmaps(candidates, 1, 4)[0]
    plan = per_bucket._jdf.queryExecution().executedPlan().toString()
    # A candidate is looked up as a set of the level below and the item it adds.
    assert plan.count("BroadcastHashJoin") == 1 and "explode(array(parent" in plan
    assert not re.search(r"Exchange (hashpartitioning|SinglePartition)", plan)


def test_few_tasks_give_positions_but_do_not_build_the_baskets(spark, tx):
    index = BasketIndex(build_baskets(tx), keep_baskets=False)
    plan = index.baskets._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" in plan and "Aggregate" not in plan


def test_pruning_and_matching_equal_brute_force(spark, tx, held):
    sets = [(1, 8), (6, 7, 8), (2, 5), (9, 10), (4, 7)]
    baskets, cands = build_baskets(tx), spark.createDataFrame([(list(s),) for s in sets], SETS)
    matched = {(b, s) for b, items in held.items() for s in sets if items.issuperset(s)}
    for limit in (2, 1_000_000):
        assert {(r["basket_id"], tuple(r["itemset"])) for r in match_itemsets(baskets, cands, limit).collect()} == matched
        kept = {r["basket_id"]: set(r["items"]) for r in prune_baskets(baskets, cands, limit=limit).collect()}
        assert kept == {b: held[b] for b, _ in matched}


def test_sets_are_anchored_on_their_rarest_item(spark, tx):
    anchored, n = anchor_sets(spark.createDataFrame([([1, 2, 8],), ([1, 99],)], SETS), build_baskets(tx))
    assert n == 2 and {tuple(r["itemset"]): r["anchor"] for r in anchored.collect()} == {(1, 2, 8): 8, (1, 99): 99}


def test_keeping_a_partitioning_leaves_the_session_alone(spark, tx):
    before = spark.conf.get(ADAPTIVE)
    copy = materialize(tx.repartition("item"), keep_partitioning=True)
    assert spark.conf.get(ADAPTIVE) == before and copy.sparkSession is spark
    assert "Exchange" not in copy.groupBy("item").count()._jdf.queryExecution().executedPlan().toString()
