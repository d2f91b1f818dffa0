"""Streaming jobs in several out-of-order batches, and mining resumed after a stop."""

import random

from pyspark.sql import functions as F

from cobasket.jobs import files, ratings
from cobasket.operators.baskets import transactions
from cobasket.plans.resume import LevelStore, frequent_from_store, mine_resumable
from cobasket.streaming.commits import BatchLog
from cobasket.streaming.jobs import ingest_raw_lines, remine_batches

from helpers import spark_rows


def _shuffled_parts(spark, df, folder, name, parts):
    rows = df.collect()
    random.Random(7).shuffle(rows)
    size = len(rows) // parts + 1
    for i in range(parts):
        chunk = rows[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_raw_lines_out_of_order(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    lines = files.raw_lines(spark, d)
    stream = _shuffled_parts(spark, lines, f"{scratch}/in", "rating_lines", 5)
    log = BatchLog(spark, f"{scratch}/log")
    ingest_raw_lines(spark, stream, log, f"{scratch}/ck").awaitTermination()
    assert len(log.committed_versions()) == 5
    assert spark_rows(log.all_rows("rows")) == spark_rows(files.read_raw_ratings(spark, d))


def test_remine_matches_batch(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    stream = _shuffled_parts(spark, ratings.ratings(spark, d), f"{scratch}/in", "title_ratings", 3)
    log = BatchLog(spark, f"{scratch}/log")
    remine_batches(stream, log, f"{scratch}/ck", 0.1).awaitTermination()
    final = log.frame(log.latest(), "itemsets")
    assert spark_rows(final) == spark_rows(ratings.mine_title_ratings(spark, d))


def test_resume_after_stop_and_partial_level(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    tx = transactions(ratings.ratings(spark, d), "viewer_id", "title_id")
    store = LevelStore(spark, f"{scratch}/run")
    mine_resumable(tx, 0.1, store, stop_after_level=2)
    assert sorted(store.completed()) == [1, 2]
    # A level-3 write that stopped before its commit marker.
    spark.createDataFrame([([1, 2, 3], 3, 1, 0.5)], "itemset ARRAY<BIGINT>, k INT, support_count BIGINT, support DOUBLE").write.parquet(
        f"{scratch}/run/levels/k=3/partial"
    )
    mine_resumable(tx, 0.1, store)
    assert spark_rows(frequent_from_store(store)) == spark_rows(ratings.mine_title_ratings(spark, d))
    assert frequent_from_store(store).groupBy("itemset").count().where(F.col("count") > 1).count() == 0
