"""Tables stored as folders, stops in the middle of a write, empty results and odd layouts."""

import os

import pytest

from cobasket.__main__ import main
from cobasket.jobs import ratings, streams
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.pipeline import mine
from cobasket.plans.resume import LevelStore, mine_resumable
from cobasket.sources.blocks import read_rating_blocks
from cobasket.streaming.commits import BatchLog

from helpers import itemset_map, spark_rows


@pytest.fixture
def as_folders(spark, data_root, scratch):
    """The small tables with three part files each."""
    for name in ("title_ratings", "title_blocks", "rating_lines"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize(
    "job",
    [
        streams.ingest_rating_blocks_stream,
        streams.stream_raw_download_ingest,
        streams.stream_title_viewer_counts,
        streams.remine_on_new_ratings,
    ],
)
def test_streams_read_folder_tables(spark, data_root, as_folders, job):
    assert spark_rows(job(spark, as_folders)) == spark_rows(job(spark, f"{data_root}/sf0.001"))


def test_half_written_markers_are_replaced(spark, data_root, scratch):
    log = BatchLog(spark, f"{scratch}/log")
    os.makedirs(f"{scratch}/log/commits/v={0:012d}")
    log.commit(0, {"rows": spark.range(3)})
    assert log.frame(0, "rows").count() == 3

    tx = ratings.viewer_titles(spark, f"{data_root}/sf0.001")
    store = LevelStore(spark, f"{scratch}/run")
    mine_resumable(tx, 0.1, store, stop_after_level=1)
    os.makedirs(f"{scratch}/run/committed/k=2")
    resumed = mine_resumable(tx, 0.1, store).itemsets
    assert itemset_map(resumed).keys() == itemset_map(mine(tx, 0.1, "basket_id", "item").itemsets).keys()


@pytest.mark.parametrize(
    "job", [ratings.write_itemset_lines, ratings.write_rule_lines, ratings.write_results_by_level]
)
def test_nothing_frequent_gives_no_rows(spark, data_root, job):
    assert job(spark, f"{data_root}/sf0.001", cutoff=1.0).collect() == []


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as out:
        out.write(text)


def test_per_block_counting_agrees_between_layouts(spark, scratch):
    lines = "1:\n1,3,2005-01-01\n2,3,2005-01-01\n2:\n1,3,2005-01-01\n2,3,2005-01-01\n"
    _write(f"{scratch}/raw/r.txt", lines)
    _write(f"{scratch}/blocks/r.txt", lines.replace("\n2:", "\n\n2:"))
    found = []
    for layout in ("raw", "blocks"):
        out = f"{scratch}/out-{layout}"
        args = ["--layout", layout, "--input", f"{scratch}/{layout}", "--per-block", "--cutoff", "0.5", "--output", out]
        written = main(args, spark)
        found.append(itemset_map(spark.read.parquet(written["itemsets"])).keys())
    assert found[0] == found[1] == {(1,), (2,), (1, 2)}


def test_empty_baskets_count(spark):
    baskets = spark.createDataFrame([(1, [7]), (2, [7]), (3, [])], "basket_id long, items array<long>")
    assert itemset_map(frequent_itemsets(baskets, 0.5).itemsets)[(7,)]["support"] == pytest.approx(2 / 3)


def test_per_block_rejects_groups(spark):
    rows = spark.createDataFrame([(1, 1, 1, 2005)], "viewer_id long, title_id long, block_id long, year int")
    with pytest.raises(ValueError):
        mine(rows, 0.1, "viewer_id", "title_id", per_block=True, group_cols=["year"])
