"""Streaming jobs over the tables, run until every row present has arrived.

A job keeps its progress and its results in ``folder``.  Called again with the
same folder, it goes on where it stopped and reads only what is new; without one
it starts afresh below the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.operators.mining import ITEMSET_COLUMNS
from cobasket.session import run_folder
from cobasket.streaming.commits import BatchLog
from cobasket.streaming.jobs import (
    ingest_block_records,
    ingest_raw_lines,
    latest_frame,
    remine_batches,
    table_stream,
    title_viewer_counts,
)


def ingest_rating_blocks_stream(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Block records as a stream, parsed and appended to a ratings table."""
    folder = folder or run_folder(spark, "block-ingest")
    query = ingest_block_records(table_stream(spark, data_dir, "title_blocks"), f"{folder}/table", f"{folder}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/table")


def stream_title_viewer_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct viewers per title, kept current as ratings arrive."""
    folder = folder or run_folder(spark, "title-viewer-counts")
    log = BatchLog(spark, f"{folder}/published")
    title_viewer_counts(table_stream(spark, data_dir, "title_ratings"), log, f"{folder}/checkpoint").awaitTermination()
    out = latest_frame(log, "counts")
    if out is None:
        return spark.createDataFrame([], "title_id BIGINT, viewer_count BIGINT")
    return out


def stream_raw_download_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Raw download lines as a stream, each rating line given the title of its header."""
    folder = folder or run_folder(spark, "raw-ingest")
    log = BatchLog(spark, f"{folder}/batches")
    ingest_raw_lines(spark, table_stream(spark, data_dir, "rating_lines"), log, f"{folder}/checkpoint").awaitTermination()
    rows = log.all_rows("rows")
    if rows is None:
        return spark.createDataFrame(
            [], "source_file STRING, line_no BIGINT, title_id BIGINT, viewer_id BIGINT, rating INT, rated_on DATE"
        )
    return rows


def remine_on_new_ratings(
    spark: SparkSession, data_dir: str, cutoff: float = 0.1, folder: str | None = None
) -> DataFrame:
    """Frequent title sets republished after each batch of arriving ratings."""
    folder = folder or run_folder(spark, "remine")
    log = BatchLog(spark, f"{folder}/batches")
    remine_batches(table_stream(spark, data_dir, "title_ratings"), log, f"{folder}/checkpoint", cutoff).awaitTermination()
    out = latest_frame(log, "itemsets")
    if out is None:
        return spark.createDataFrame([], "itemset ARRAY<BIGINT>, k INT, support_count BIGINT, support DOUBLE")
    return out.select(*ITEMSET_COLUMNS)
