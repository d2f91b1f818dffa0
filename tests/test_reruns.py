"""Jobs that are run again in the same folder: streams go on, written results are replaced."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobasket.jobs import files, ratings, reports, streams
from cobasket.streaming.commits import BatchLog

from helpers import spark_rows


@pytest.mark.parametrize(
    "job,table,batch_job",
    [
        (streams.ingest_rating_blocks_stream, "title_blocks", files.read_rating_blocks),
        (streams.stream_raw_download_ingest, "rating_lines", files.read_raw_ratings),
        (streams.remine_on_new_ratings, "title_ratings", ratings.mine_title_ratings),
    ],
)
def test_a_stream_goes_on_where_it_stopped(spark, data_root, scratch, job, table, batch_job):
    source = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    part = F.pmod(F.xxhash64(source.columns[0], F.lit(3)), F.lit(2))
    target = f"{scratch}/{table}.parquet"
    source.where(part == 0).coalesce(1).write.parquet(target)
    before = job(spark, scratch, folder=f"{scratch}/progress").count()
    source.where(part == 1).coalesce(1).write.mode("append").parquet(target)
    after = job(spark, scratch, folder=f"{scratch}/progress")
    assert spark_rows(after) == spark_rows(batch_job(spark, scratch))
    # Nothing new: nothing changes.
    assert job(spark, scratch, folder=f"{scratch}/progress").count() == after.count() >= before > 0


def test_written_tables_are_replaced_by_a_rerun(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    for _ in range(2):
        latest = reports.latest_ratings(spark, d, f"{scratch}/latest")
        table = files.rating_files_to_table(spark, d, f"{scratch}/table")
    assert latest.count() == latest.select("viewer_id", "title_id").distinct().count()
    assert table.count() == files.all_rating_rows(spark, d).count()
    log = BatchLog(spark, f"{scratch}/latest")
    usable = reports.judged_ratings(spark, d).where("reason IS NULL").count()
    unusable = log.frame(log.latest(), "quarantine")
    assert unusable.count() + usable == reports.judged_ratings(spark, d).count() and unusable.where("reason IS NULL").count() == 0


def test_results_by_level_are_replaced_by_a_rerun(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    first = ratings.write_results_by_level(spark, d, 0.1, scratch).collect()
    second = {(r["output"], r["k"]): r["rows"] for r in ratings.write_results_by_level(spark, d, 0.2, scratch).collect()}
    sets = Counter(r["k"] for r in ratings.mine_title_ratings(spark, d, 0.2).collect())
    assert {k: n for (name, k), n in second.items() if name == "itemsets"} == dict(sets)
    assert len(first) > len(second)
