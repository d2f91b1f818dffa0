"""Mixing sources: targets, exact budgets and repeatable choices."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobasket.llm.source_mix import choose_by_length, mix_sources, nearest_sum, plan_source, share_out


def test_targets_share_everything_by_weight():
    assert share_out([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    # The first source is full at three times its size, the others share the rest 2 : 1.
    assert share_out([10, 145, 145], [5, 2, 1]) == pytest.approx([30, 180, 90])
    assert share_out([10, 10, 280], [5, 2, 1]) == pytest.approx([30, 30, 240])
    assert share_out([0, 0], [5, 2]) == [0, 0] and share_out([], []) == []


def test_nearest_sum_equals_trying_everything():
    r = random.Random(2)
    for _ in range(300):
        lengths = np.array(r.sample(range(1, 30), r.randint(1, 4)))
        counts = np.array([r.randint(0, 3) for _ in lengths])
        budget = r.randint(0, int((lengths * counts).sum()))
        sums = [sum(n * w for n, w in zip(take, lengths)) for take in itertools.product(*[range(c + 1) for c in counts])]
        taken = nearest_sum(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all()
        assert abs((taken * lengths).sum() - budget) == min(abs(s - budget) for s in sums)


def test_large_budgets_are_met_to_the_word():
    r = np.random.default_rng(4)
    lengths, counts = np.arange(0, 5000), r.integers(0, 2_000_000, 5000)
    total = int((lengths * counts).sum())
    for budget in (0, 1, 4_999, total // 3, total - 7, total):
        taken = choose_by_length(lengths, counts, budget)
        assert (taken <= counts).all() and (taken >= 0).all() and (taken * lengths).sum() == budget


def test_one_long_document_does_not_spoil_the_budget():
    # 9,000 words: short documents come twice or more, as the long one is too long.
    copies = plan_source(np.array([10, 14_000]), np.array([400, 1]), 9_000.0, 3)
    assert list(copies) == [900, 0]


def test_mix_meets_its_targets(spark):
    r = random.Random(6)
    sources = ["b", "a", None, "é", "Z"]
    # Made-up texts; one source holds a third of all, another has equal lengths only.
    rows = [(i, r.choice(sources + ["b"] * 2), " w\t" * r.randint(0, 90)) for i in range(3000)]
    rows += [(4000 + i, "same", "x " * 40) for i in range(500)] + [(9000, "a", None), (9001, "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit(1), "place": F.lit(2)})
    got = mix_sources(docs).collect()
    assert Counter(x["doc_id"] for x in got) == Counter(x[0] for x in rows)
    sizes = {i: len((text or "").split()) for i, _, text in rows}
    held, taken, target = Counter(), Counter(), {}
    for x in got:
        assert x["size"] == sizes[x["doc_id"]] and 0 <= x["copies"] <= 3
        held[x["source"]] += x["size"]
        taken[x["source"]] += x["size"] * x["copies"]
        target[x["source"]] = x["target"]
    order = sorted(held, key=lambda s: (s is None, s or ""))
    assert [target[s] for s in order] == pytest.approx(share_out([held[s] for s in order], [5, 2, 1, 5, 2, 1, 5]))
    assert all(x["source_size"] == held[x["source"]] for x in got)
    for s in order:
        assert abs(taken[s] - target[s]) <= (20 if s == "same" else 0.5)
    again = {x["doc_id"]: x["copies"] for x in mix_sources(docs.repartition(5)).collect()}
    assert again == {x["doc_id"]: x["copies"] for x in got}


def test_lengths_give_their_share(spark):
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"), F.repeat(F.lit("w "), (F.col("id") % 16 + 1).cast("int")).alias("text")
    )
    copies = defaultdict(list)
    for x in mix_sources(docs).where("source = 'b'").collect():
        copies[x["size"]].append(x["copies"])
    shares = [sum(c) / len(c) for c in copies.values()]
    assert max(shares) - min(shares) < 0.2


def test_no_documents(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
