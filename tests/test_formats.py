"""Readers and writers: round trips and reading across file splits."""

import random

from pyspark.sql import functions as F

from cobasket.jobs import ratings
from cobasket.sources.blocks import read_rating_blocks, write_rating_blocks
from cobasket.sources.lines import read_baskets, read_itemsets, write_baskets, write_itemsets, write_rules

from helpers import spark_rows


def test_blocks_round_trip(spark, data_root, scratch):
    rows = ratings.viewer_rows(spark, f"{data_root}/sf0.001")
    write_rating_blocks(rows, f"{scratch}/blocks")
    back = read_rating_blocks(spark, f"{scratch}/blocks")
    cols = ["title_id", "viewer_id", "rating", "rated_on"]
    assert spark_rows(back.select(*cols)) == spark_rows(rows.select(*cols))


def test_baskets_round_trip(spark, scratch):
    baskets = spark.createDataFrame([(1, [3, 1, 2]), (2, [5]), (30, [10, 2])], "basket_id BIGINT, items ARRAY<BIGINT>")
    write_baskets(baskets, f"{scratch}/b")
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/b").collect())
    assert lines == ["1\t1,2,3", "2\t5", "30\t2,10"]
    back = {r["basket_id"]: r["items"] for r in read_baskets(spark, f"{scratch}/b").collect()}
    assert back == {1: [1, 2, 3], 2: [5], 30: [2, 10]}


def test_itemsets_and_rules_round_trip(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    itemsets = ratings.mine(ratings.ratings(spark, d), 0.1).itemsets
    write_itemsets(itemsets, f"{scratch}/sets")
    back = read_itemsets(spark, f"{scratch}/sets").select("itemset", "support")
    assert spark_rows(back) == spark_rows(itemsets.select("itemset", "support"))
    rules = ratings.title_rating_rules(spark, d)
    write_rules(rules, f"{scratch}/rules")
    text = spark.read.text(f"{scratch}/rules")
    assert text.count() == rules.count()
    line = text.where(F.col("value").startswith("[")).first()["value"]
    assert " -> " in line and "\t" in line


def test_rating_blocks_job_reads_back(spark, data_root):
    from cobasket.sources.blocks import explode_rating_blocks

    d = f"{data_root}/odd"
    written = ratings.write_title_blocks(spark, d)
    back = explode_rating_blocks(written.select("block_id", "body"))
    cols = ["title_id", "viewer_id", "rating", "rated_on", "block_id"]
    assert spark_rows(back.select(*cols)) == spark_rows(ratings.viewer_rows(spark, d).select(*cols))
    sizes = {(r["block_id"], r["title_id"]): r["n_lines"] for r in written.collect()}
    expected = ratings.viewer_rows(spark, d).groupBy("block_id", "title_id").count().collect()
    assert sizes == {(r["block_id"], r["title_id"]): r["count"] for r in expected}


def test_levels_of_the_raw_download_are_written_where_the_caller_says(spark, data_root, scratch):
    from cobasket.jobs.reports import mine_download_per_block
    from cobasket.sources.lines import read_baskets, read_itemsets

    found = mine_download_per_block(spark, f"{data_root}/sf0.001", output=f"{scratch}/run")
    per_level = {r["k"]: r["count"] for r in found.groupBy("k").count().collect()}
    assert 2 in per_level
    for k, n in per_level.items():
        assert read_itemsets(spark, f"{scratch}/run/iteration_{k}/itemsets").count() == n
        assert read_baskets(spark, f"{scratch}/run/iteration_{k}/baskets").count() > 0
    assert spark.read.text(f"{scratch}/run/iteration_2/rules").count() == 2 * per_level[2]
