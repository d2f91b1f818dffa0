"""Level sizes of the shared-table views, and laws of the results."""

from collections import Counter

from pyspark.sql import functions as F

from cobasket.jobs import orders, ratings


def test_order_type_levels(spark, data_root):
    rows = orders.order_part_type_itemsets(spark, f"{data_root}/sf0.01").collect()
    assert Counter(r["k"] for r in rows) == {1: 6, 2: 15, 3: 20}
    assert orders.order_part_type_rules(spark, f"{data_root}/sf0.01").count() == 90


def test_level_summary(spark, data_root):
    rows = {r["k"]: r for r in ratings.level_summary_report(spark, f"{data_root}/sf0.01").collect()}
    assert rows[1]["n_candidates"] == 200
    assert rows[2]["n_candidates"] == rows[1]["n_frequent"] * (rows[1]["n_frequent"] - 1) // 2
    kept = [rows[k]["n_baskets_kept"] for k in sorted(rows)]
    assert kept == sorted(kept, reverse=True)
    itemsets = ratings.mine_title_ratings(spark, f"{data_root}/sf0.01")
    per_level = dict(Counter(r["k"] for r in itemsets.collect()))
    assert {k: r["n_frequent"] for k, r in rows.items() if r["n_frequent"]} == per_level


def test_subsets_of_frequent_sets_are_frequent(spark, data_root):
    sets = {tuple(r["itemset"]): r["support"] for r in ratings.mine_title_ratings(spark, f"{data_root}/sf0.01").collect()}
    for s, support in sets.items():
        for drop in range(len(s)):
            sub = s[:drop] + s[drop + 1 :]
            if sub:
                assert sub in sets and sets[sub] >= support


def test_rules_laws(spark, data_root):
    rules = ratings.title_rating_rules(spark, f"{data_root}/sf0.01")
    assert rules.where((F.col("confidence") <= 0) | (F.col("confidence") > 1)).count() == 0
    per_set = rules.groupBy(F.array_sort(F.concat("antecedent", F.array("consequent"))).alias("s"), "k").count()
    assert per_set.where(F.col("count") != F.col("k")).count() == 0


def test_approximations_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    exact = {r["title_id"]: r["support_count"] for r in ratings.title_support(spark, d).collect()}
    for r in ratings.approx_title_support(spark, d).collect():
        assert abs(r["est_viewers"] - exact[r["title_id"]]) <= 0.05 * exact[r["title_id"]]
    n = ratings.count_viewers(spark, d).first()["n_baskets"]
    est = ratings.approx_viewer_count(spark, d).first()["est_baskets"]
    assert abs(est - n) <= 0.02 * n
    exact_sets = {tuple(r["itemset"]): r["support"] for r in ratings.mine_title_ratings(spark, d).collect()}
    sampled = {tuple(r["itemset"]): r["support"] for r in ratings.sampled_frequent_itemsets(spark, d).collect()}
    for s, support in exact_sets.items():
        if support > 0.12:
            assert s in sampled
    # This folder holds fewer viewers than the error bound needs, so the
    # sample is every viewer and the estimate is exact.
    for s, support in sampled.items():
        assert s in exact_sets
        assert abs(support - exact_sets[s]) <= 0.01


def test_write_results_by_level(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r["output"], r["k"]): r["rows"] for r in ratings.write_results_by_level(spark, d).collect()}
    sets = Counter(r["k"] for r in ratings.mine_title_ratings(spark, d).collect())
    rules = Counter(r["k"] for r in ratings.title_rating_rules(spark, d).collect())
    assert {k: v for (o, k), v in got.items() if o == "itemsets"} == dict(sets)
    assert {k: v for (o, k), v in got.items() if o == "rules"} == dict(rules)
    kept = {r["k"]: r["n_baskets_kept"] for r in ratings.level_summary_report(spark, d).collect() if r["k"] >= 2}
    assert {k: v for (o, k), v in got.items() if o == "baskets"} == {k: n for k, n in kept.items() if n}
