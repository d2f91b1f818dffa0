"""The strongest title sets against brute force, and predicted ratings against the mean."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from cobasket.jobs import insights, ratings
from cobasket.operators.taste import RatingModel
from cobasket.operators.top_sets import top_itemsets


@pytest.mark.parametrize("top", [1, 12, 40, 5000])
def test_top_sets_equal_brute_force(spark, top):
    r = random.Random(top)
    held = {b: {i for i in range(1, 10) if r.random() < (0.95 if i < 5 else 0.3)} for b in range(70)}
    want = []
    for k in range(2, 10):
        for s in itertools.combinations(range(1, 10), k):
            n = sum(items.issuperset(s) for items in held.values())
            if n:
                want.append((-n, k, s))
    tx = spark.createDataFrame([(b, i) for b, items in held.items() for i in items], "basket_id LONG, item LONG")
    got = [(-x["support_count"], x["k"], tuple(x["itemset"])) for x in top_itemsets(tx, top).orderBy("rank").collect()]
    assert got == sorted(want)[:top]


def test_top_title_sets_hold_their_subsets(spark, data_root):
    rows = insights.top_title_sets(spark, f"{data_root}/sf0.001").collect()
    ranks = {tuple(r["itemset"]): r["rank"] for r in rows}
    assert sorted(ranks.values()) == list(range(1, 1001))
    for s, rank in ranks.items():
        assert all(ranks[sub] < rank for sub in itertools.combinations(s, len(s) - 1) if len(sub) > 1)


def test_predictions_are_no_worse_than_the_mean(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = insights.predict_holdout_ratings(spark, d)
    assert rows.where("predicted_rating IS NULL OR predicted_rating NOT BETWEEN 1 AND 5").count() == 0
    asked = ratings.viewer_rows(spark, d).where("source_file = 'holdout.txt'").select("viewer_id", "title_id").distinct().count()
    assert rows.where("split = 'asked' AND actual_rating IS NULL").count() == asked
    check = rows.where("split = 'check'")
    model = check.agg(F.avg(F.pow(F.col("predicted_rating") - F.col("actual_rating"), 2)), F.var_pop("actual_rating")).first()
    assert model[0] <= 1.02**2 * model[1]


def test_taste_is_learned(spark):
    # Made-up ratings: even titles are good, and viewer 1 likes everything.
    known = [(v, t, min(5, 2 + 2 * (t % 2 == 0) + (v == 1))) for v in range(1, 80) for t in range(1, 60)]
    model = RatingModel(spark.createDataFrame(known, "viewer_id LONG, title_id LONG, rating INT"), damping=1)
    pairs = spark.createDataFrame([(1, 2), (2, 2), (2, 1), (1, 1), (999, 999)], "viewer_id LONG, title_id LONG")
    got = {(r["viewer_id"], r["title_id"]): r["predicted_rating"] for r in model.predict(pairs).collect()}
    assert got[1, 2] > got[2, 2] > got[1, 1] > got[2, 1] and got[999, 999] == pytest.approx(model.mean)
    empty = RatingModel(spark.createDataFrame([], "viewer_id LONG, title_id LONG, rating INT"))
    assert {r["predicted_rating"] for r in empty.predict(pairs).collect()} == {3.0}
