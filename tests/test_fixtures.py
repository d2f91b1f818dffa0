"""Small inputs with known answers: the lattice of a 5-viewer input, strictness,
caps, per-block counting and edge cases."""

from collections import Counter

import pytest

from cobasket.operators.baskets import transactions
from cobasket.operators.candidates import generate_candidates
from cobasket.operators.mining import mine_itemsets
from cobasket.plans.pipeline import mine, mine_per_block
from cobasket.sources.blocks import read_rating_blocks

# Sixteen ratings of four titles by five viewers, as block files.
BLOCKS = """1:
1,2,2005-05-05
2,4,2005-05-05
3,5,2005-05-05
4,1,2005-05-05

2:
1,2,2005-05-05
2,4,2005-05-05
4,1,2005-05-05
5,5,2005-05-05

3:
1,2,2005-05-05
2,4,2005-05-05
4,1,2005-05-05
5,5,2005-05-05

4:
1,2,2005-05-05
2,4,2005-05-05
4,1,2005-05-05
5,5,2005-05-05
"""


@pytest.fixture
def lattice(spark, scratch):
    path = f"{scratch}/blocks.txt"
    with open(path, "w") as f:
        f.write(BLOCKS)
    return read_rating_blocks(spark, path)


def per_level(result):
    return dict(Counter(r["k"] for r in result.itemsets.collect()))


def test_full_lattice(lattice):
    result = mine(lattice, 0.1, track_levels=True)
    assert per_level(result) == {1: 4, 2: 6, 3: 4, 4: 1}
    summary = {r["k"]: r for r in result.summary().collect()}
    assert [summary[k]["n_baskets_kept"] for k in sorted(summary)] == [5, 4, 4, 3]
    rules = result.rules().collect()
    assert len(rules) == 28
    conf = Counter(r["confidence"] for r in rules)
    assert conf == {1.0: 18, 0.7499999999999999: 10}
    supports = {tuple(r["itemset"]): r["support"] for r in result.itemsets.collect()}
    assert supports[(2, 3, 4)] == 0.8 and supports[(1, 2, 3, 4)] == 0.6


def test_strict_cutoff(lattice):
    result = mine(lattice, 0.6, track_levels=True)
    assert per_level(result) == {1: 4, 2: 3, 3: 1}
    assert len(result.rules().collect()) == 9
    assert mine(lattice, 0.8).itemsets.count() == 0


def test_item_cap_is_inclusive(lattice):
    result = mine(lattice, 0.1, max_item_id=2)
    assert per_level(result) == {1: 2, 2: 1}
    assert len(result.rules().collect()) == 2


def test_viewer_cap_is_exclusive_and_changes_n(lattice):
    result = mine(lattice, 0.1, max_basket_id=5, track_levels=True)
    assert result.universe.n_baskets == 4
    assert per_level(result) == {1: 4, 2: 6, 3: 4, 4: 1}
    kept = {r["k"]: r["n_baskets_kept"] for r in result.summary().collect()}
    assert [kept[k] for k in sorted(kept)] == [4, 3, 3, 3]


def test_per_block_counting(spark):
    # Title 1 with viewers 1, 1, 2; title 2 in two blocks: viewers 1, 3 and 2, 4.
    rows = [(1, 1, 10), (1, 1, 10), (2, 1, 10), (1, 2, 20), (3, 2, 20), (2, 2, 30), (4, 2, 30)]
    lines = spark.createDataFrame(rows, "basket_id BIGINT, item BIGINT, block_id BIGINT")
    default = mine_itemsets(lines.select("basket_id", "item").distinct(), 0.5)
    got = {tuple(r["itemset"]): r["support"] for r in default.itemsets.collect()}
    assert got == {(2,): 1.0}
    per_block = mine_per_block(lines, 0.5)
    got = {tuple(r["itemset"]): r["support"] for r in per_block.itemsets.collect()}
    assert got == {(1,): 0.75}


def test_n_never_shrinks(spark):
    tx = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (4, 4)], "basket_id BIGINT, item BIGINT")
    got = {tuple(r["itemset"]): r["support"] for r in mine_itemsets(tx, 0.3).itemsets.collect()}
    assert got[(1, 2)] == 0.5


def test_ratio_not_product(spark):
    # 29 of 100 baskets hold item 1: 29/100 is not above 0.29 in doubles.
    rows = [(b, 1) for b in range(29)] + [(b, 2) for b in range(100)]
    tx = spark.createDataFrame(rows, "basket_id BIGINT, item BIGINT")
    got = {tuple(r["itemset"]) for r in mine_itemsets(tx, 0.29).itemsets.collect()}
    assert (1,) not in got and (2,) in got


def test_numeric_order(spark):
    tx = spark.createDataFrame([(1, 10), (1, 2), (2, 10), (2, 2)], "basket_id BIGINT, item BIGINT")
    sets = [r["itemset"] for r in mine_itemsets(tx, 0.1).itemsets.where("k = 2").collect()]
    assert sets == [[2, 10]]


def test_candidates_with_and_without_pruning(spark):
    level = spark.createDataFrame([([1, 2],), ([1, 3],)], "itemset ARRAY<BIGINT>")
    assert [r[0] for r in generate_candidates(level).collect()] == [[1, 2, 3]]
    assert generate_candidates(level, prune=True).count() == 0
    disjoint = spark.createDataFrame([([1, 2],), ([3, 4],)], "itemset ARRAY<BIGINT>")
    assert generate_candidates(disjoint).count() == 0


def test_empty_input(spark):
    tx = spark.createDataFrame([], "basket_id BIGINT, item BIGINT")
    result = mine_itemsets(tx, 0.1)
    assert result.itemsets.count() == 0
    assert result.rules().count() == 0
    assert result.itemsets.columns == ["itemset", "k", "support_count", "support"]


def test_null_rows_are_dropped_before_n(spark):
    rows = spark.createDataFrame([(1, 1), (None, 1), (2, None), (3, 2)], "viewer_id BIGINT, title_id BIGINT")
    tx = transactions(rows, "viewer_id", "title_id")
    result = mine_itemsets(tx, 0.1)
    assert result.universe.n_baskets == 2


def test_untidy_block_files(spark, scratch):
    untidy = "\n\n1:\n1,2,2005-05-05\n\n\n\n2:\n1,4,2005-05-05\n2,3,2005-05-05\n\n3:\n"
    path = f"{scratch}/untidy.txt"
    with open(path, "w") as f:
        f.write(untidy)
    got = sorted((r["title_id"], r["viewer_id"]) for r in read_rating_blocks(spark, path).collect())
    assert got == [(1, 1), (2, 1), (2, 2)]


def test_non_numeric_id_fails(spark, scratch):
    path = f"{scratch}/bad.txt"
    with open(path, "w") as f:
        f.write("1:\nabc,2,2005-05-05\n")
    with pytest.raises(Exception):
        read_rating_blocks(spark, path).collect()


def test_block_longer_than_split(spark, scratch):
    lines = "\n".join(f"{v},3,2005-01-01" for v in range(1, 400))
    path = f"{scratch}/long.txt"
    with open(path, "w") as f:
        f.write(f"7:\n{lines}\n\n8:\n1,1,2005-01-01\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        rows = read_rating_blocks(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = Counter(r["title_id"] for r in rows)
    assert got == {7: 399, 8: 1}


def test_fpgrowth_and_levelwise_agree_with_brute_force(spark):
    import itertools
    import random

    rng = random.Random(11)
    baskets = {b: sorted(rng.sample(range(1, 13), rng.randint(1, 7))) for b in range(1, 121)}
    rows = [(b, i) for b, items in baskets.items() for i in items]
    tx = spark.createDataFrame(rows, "basket_id BIGINT, item BIGINT")
    for cutoff in (0.05, 0.125, 0.3):
        counts = Counter()
        for items in baskets.values():
            for k in range(1, len(items) + 1):
                counts.update(itertools.combinations(items, k))
        expected = {s: c for s, c in counts.items() if c / len(baskets) > cutoff}
        for method in ("levelwise", "fpgrowth"):
            got = {tuple(r["itemset"]): r["support_count"] for r in mine_itemsets(tx, cutoff, method=method).itemsets.collect()}
            assert got == expected, (method, cutoff)


def test_candidates_in_chunks_equal_one_broadcast(spark):
    import itertools

    pairs = [list(p) for p in itertools.combinations(range(1, 9), 2) if sum(p) % 3]
    level = spark.createDataFrame([(p,) for p in pairs], "itemset ARRAY<BIGINT>")
    n_rows = len(pairs) * 2
    whole = sorted(tuple(r[0]) for r in generate_candidates(level, n_rows=n_rows).collect())
    split = sorted(tuple(r[0]) for r in generate_candidates(level, n_rows=n_rows, limit=7).collect())
    assert whole == split
    whole = sorted(tuple(r[0]) for r in generate_candidates(level, prune=True, n_rows=n_rows).collect())
    split = sorted(tuple(r[0]) for r in generate_candidates(level, prune=True, n_rows=n_rows, limit=7).collect())
    assert whole == split
    singles = spark.createDataFrame([([i],) for i in range(1, 30)], "itemset ARRAY<BIGINT>")
    assert generate_candidates(singles, n_rows=29, limit=5).count() == 29 * 28 // 2


def test_frequent_itemsets_from_baskets_keeps_n(spark):
    from cobasket.operators.mining import frequent_itemsets

    baskets = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, [1])], "basket_id BIGINT, items ARRAY<BIGINT>")
    got = {tuple(r["itemset"]): r["support"] for r in frequent_itemsets(baskets, 0.3, n_baskets=4).itemsets.collect()}
    assert got == {(1,): 0.75, (2,): 0.5, (1, 2): 0.5}


def test_command_line_writes_levels(spark, scratch):
    from cobasket.__main__ import main

    path = f"{scratch}/blocks.txt"
    with open(path, "w") as f:
        f.write(BLOCKS)
    written = main(["--input", path, "--output", f"{scratch}/out", "--cutoff", "0.1", "--format", "text"], spark)
    sets = spark.read.text(written["itemsets"])
    assert sorted(Counter(r["k"] for r in sets.collect()).items()) == [(1, 4), (2, 6), (3, 4), (4, 1)]
    assert spark.read.text(written["rules"]).count() == 28
    assert spark.read.text(written["baskets"]).where("k = 4").count() == 3
