"""Shapes of the physical plans that matter at scale: where the shuffles are."""

import re


from cobasket.jobs import ratings
from cobasket.operators.baskets import build_baskets, transactions
from cobasket.operators.counting import BasketIndex
from cobasket.operators.materialize import materialize
from cobasket.operators.recommend import recommend, rule_hits
from cobasket.plans.pipeline import mine


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.split("\n") if re.search(r"\bExchange (hashpartitioning|SinglePartition|RoundRobin)", line)]


def test_support_counting_shuffles_only_partial_counts(spark, data_root):
    tx = transactions(ratings.ratings(spark, f"{data_root}/sf0.001"), "viewer_id", "title_id")
    index = BasketIndex(build_baskets(tx), keep_baskets=False)
    cands = materialize(spark.createDataFrame([([31, 152],), ([31, 69, 152],)], "itemset ARRAY<BIGINT>"))
    plan = shuffles(index.support(cands, 2, 3))
    assert len(plan) == 1 and "itemset" in plan[0]


def test_recommendations_shuffle_only_to_build_baskets(spark, data_root):
    d = f"{data_root}/sf0.001"
    rules = materialize(ratings.title_rating_rules(spark, d))
    baskets = build_baskets(ratings.viewer_titles(spark, d))
    plan = shuffles(recommend(baskets, rules, rules.count()))
    assert len(plan) == 1 and "basket_id" in plan[0]


def test_holdout_rules_fire_once(spark, data_root):
    tx = transactions(ratings.ratings(spark, f"{data_root}/sf0.001"), "viewer_id", "title_id")
    rules = materialize(ratings.title_rating_rules(spark, f"{data_root}/sf0.001"))
    plan = rule_hits(build_baskets(tx), tx, rules, rules.count())._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"forall\(", plan)) == 1


def test_recommendations_leave_mined_baskets_where_they_are(spark, data_root):
    result = mine(ratings.ratings(spark, f"{data_root}/sf0.001"), 0.1)
    rules = materialize(result.rules())
    plan = shuffles(recommend(result.baskets, rules, rules.count()))
    assert not [line for line in plan if "basket_id" in line]


def test_tracked_levels_keep_one_bitmap_per_bucket(spark):
    baskets = spark.createDataFrame([(b, [1, 2, 3][: b % 3 + 1]) for b in range(9)], "basket_id LONG, items ARRAY<LONG>")
    cands = materialize(spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 3],)], "itemset ARRAY<LONG>"))
    index = BasketIndex(baskets)
    summaries = materialize(index.bucket_summaries(cands, 3, 2))
    assert summaries.columns == ["bucket", "counts", "kept"]
    assert summaries.count() == index.baskets.select("bucket").distinct().count()
    got = {tuple(r["itemset"]): r["support_count"] for r in index.support_from(summaries).collect()}
    assert got == {(1, 2): 6, (1, 3): 3, (2, 3): 3}
    assert index.kept_baskets(index.kept_bitmaps(summaries)).count() == 6


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = ratings.cap_viewers(spark, f"{data_root}/sf0.001").select("title_id", "viewer_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(viewer_id), LessThan(viewer_id,20000)]" in plan
    assert "ReadSchema: struct<title_id:bigint,viewer_id:bigint>" in plan
