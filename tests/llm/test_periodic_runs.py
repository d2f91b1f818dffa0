"""Periodic runs against a search that tries every period at every place."""

import random

import pytest
from pyspark.sql import functions as F

from cobasket.llm import periodic_runs
from cobasket.llm.periodic_runs import collapse_runs, find_runs


def brute_runs(words):
    """``(start, length, period)`` of all runs, by start and then period."""
    smallest = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                smallest.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in smallest.items()), key=lambda r: (r[0], r[2]))


def made_up_texts():
    r = random.Random(3)
    texts = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "la " * 3000, 6: "a b " * 9 + "c", 7: "x x x x x", 8: "x x x x x x"}
    for i in range(10, 260):
        words = []
        while len(words) < r.choice([8, 60, 300]):
            stretch = [r.choice("abé "[: r.randint(1, 4)]) for _ in range(r.randint(1, 30))]
            words += (stretch * 9)[: r.randint(1, 9 * len(stretch))]
        texts[i] = r.choice([" ", "\n", "  \t"]).join(words)
    return texts


@pytest.mark.parametrize("slice_words", [50, 200_000])
def test_runs_and_collapsed_texts_equal_brute_force(spark, monkeypatch, slice_words):
    monkeypatch.setattr(periodic_runs, "SLICE_WORDS", slice_words)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumns({"runs": F.lit(1), "start": F.lit(2)})
    got = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(docs).collect()}
    want = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().split()
        runs = brute_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want[doc_id] = (runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    assert got == want
    assert got[5] == ([(0, 3000, 1)], "la") and got[7][0] == []


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0
