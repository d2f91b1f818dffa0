"""Orders of items and item pairs, on baskets that are hard to take apart."""

import itertools
import random

import pytest

from cobasket.operators.pairs import pair_counts
from cobasket.operators.sequences import frequent_sequences
from cobasket.sources.blocks import explode_rating_blocks


def test_sequences_equal_brute_force(spark):
    r = random.Random(9)
    # Made-up baskets of six items on few days, with repeats.
    rows = [(b, i, r.randint(1, 4)) for b in range(60) for i in range(1, 7) if r.random() < 0.8]
    rows += [(b, i, 4) for b, i, _ in rows[:30]]
    first = {}
    for b, i, day in rows:
        first.setdefault(b, {})[i] = min(day, first.get(b, {}).get(i, day))
    want = {}
    for k in range(1, 5):
        for s in itertools.permutations(range(1, 7), k):
            n = sum(all(i in d for i in s) and all(d[a] < d[b] for a, b in zip(s, s[1:])) for d in first.values())
            if n / len(first) > 0.1:
                want[s] = n
    got = frequent_sequences(spark.createDataFrame(rows, "basket_id LONG, item LONG, day INT"), 0.1)
    assert {tuple(x["sequence"]): x["support_count"] for x in got.collect()} == want and max(map(len, want)) >= 3


def test_many_items_of_one_day_have_no_order(spark):
    rows = [(b, i, 1) for b in range(200) for i in range(50)] + [(b, 99, 2) for b in range(200)]
    got = frequent_sequences(spark.createDataFrame(rows, "basket_id LONG, item LONG, day INT"), 0.5).collect()
    assert len(got) == 51 + 50


@pytest.mark.parametrize("part", [1, 3, 1000])
def test_pairs_of_large_baskets(spark, part):
    r = random.Random(part)
    held = {b: sorted(r.sample(range(30), r.randint(0, 12))) for b in range(50)}
    want = {}
    for items in held.values():
        for pair in itertools.combinations(items, 2):
            want[pair] = want.get(pair, 0) + 1
    baskets = spark.createDataFrame(list(held.items()), "basket_id LONG, items ARRAY<LONG>")
    assert {(x["a"], x["b"]): x["n_both"] for x in pair_counts(baskets, part=part).collect()} == want


def test_a_lone_header_must_be_a_title(spark):
    records = "block_id LONG, body STRING"
    assert explode_rating_blocks(spark.createDataFrame([(1, "12:\n"), (2, ""), (3, None)], records)).count() == 0
    with pytest.raises(Exception, match="bad title id header"):
        explode_rating_blocks(spark.createDataFrame([(1, "abc:")], records)).count()
