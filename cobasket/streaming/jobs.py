"""Streaming ingestion and continuously updated results.

Each job reads its source as a file stream, processes micro-batches with
Structured Streaming, and keeps its progress in a checkpoint folder, so a
restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cobasket.operators.baskets import transactions
from cobasket.operators.mining import ITEMSET_COLUMNS, mine_itemsets
from cobasket.sources.blocks import explode_rating_blocks
from cobasket.sources.raw import assign_headers, parse_raw_lines
from cobasket.streaming.commits import BatchLog, is_folder


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the table ``<data_dir>/<name>.parquet``, a folder of files or a single one."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def ingest_block_records(records: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Parse arriving block records and append their rating rows to a Parquet table.

    A record seen again under the same ``block_id`` adds nothing (the
    deduplication state holds one key per record).  The file sink and the
    checkpoint make every batch land exactly once.  A non-numeric id fails
    the query.
    """
    rows = explode_rating_blocks(records.dropDuplicates(["block_id"]), keep=("block_id",))
    return (
        rows.select("title_id", "viewer_id", "rating", "rated_on", "block_id")
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def title_viewer_counts(ratings: DataFrame, log: BatchLog, checkpoint: str) -> StreamingQuery:
    """Distinct viewers per title, republished after every batch.

    Late rows count like any other; nothing is dropped for lateness.  The
    deduplication state keeps each (title, viewer) once, so repeats and
    re-ratings never raise a count.
    """
    pairs = ratings.where(F.col("viewer_id").isNotNull()).select("title_id", "viewer_id").dropDuplicates(
        ["title_id", "viewer_id"]
    )
    counts = pairs.groupBy("title_id").agg(F.count(F.lit(1)).cast("bigint").alias("viewer_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not log.is_committed(batch_id):
            log.commit(batch_id, {"counts": batch})

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_frame(log: BatchLog, name: str) -> DataFrame | None:
    version = log.latest()
    return None if version is None else log.frame(version, name)


def _resolve_lines(spark: SparkSession, frontier: DataFrame, pending: DataFrame):
    """Lines whose header is known: every line from the file's start up to them has arrived.

    ``frontier`` holds per file ``done_through`` (all lines up to it were
    handled) and ``last_header`` (its latest header at or above that line).
    Returns the resolved rating rows, the new frontier and the lines still
    waiting.
    """
    with_front = pending.join(frontier, "source_file", "left").withColumn(
        "_done", F.coalesce(F.col("done_through"), F.lit(0)).cast("bigint")
    )
    after = with_front.where(F.col("line_no") > F.col("_done")).select(
        "source_file", "line_no", "value", "_done", "last_header"
    )
    nums = after.select("source_file", "line_no", "_done")
    nxt = nums.select("source_file", (F.col("line_no") - 1).alias("line_no"))
    run_ends = nums.join(nxt, ["source_file", "line_no"], "left_anti")
    starts = nums.where(F.col("line_no") == F.col("_done") + 1).select("source_file").distinct()
    reach = (
        run_ends.join(starts, "source_file", "left_semi")
        .groupBy("source_file")
        .agg(F.min("line_no").alias("_reach"))
    )
    after = after.join(reach, "source_file", "left").withColumn(
        "_reach", F.coalesce(F.col("_reach"), F.col("_done"))
    )
    ready = after.where(F.col("line_no") <= F.col("_reach"))
    waiting = after.where(F.col("line_no") > F.col("_reach")).select("source_file", "line_no", "value")

    carried = (
        frontier.where(F.col("last_header").isNotNull())
        .join(ready.select("source_file").distinct(), "source_file", "left_semi")
        .select(
            "source_file",
            F.col("last_header.header_line_no").alias("line_no"),
            F.concat(F.col("last_header.title_id").cast("string"), F.lit(":")).alias("value"),
        )
    )
    context = ready.select("source_file", "line_no", "value").unionByName(carried)
    rows = parse_raw_lines(context).join(
        ready.select("source_file", "line_no"), ["source_file", "line_no"], "left_semi"
    )
    headed = assign_headers(context)
    new_last = headed.groupBy("source_file").agg(
        F.max_by(F.struct("header_line_no", "title_id"), F.col("header_line_no")).alias("last_header")
    )
    reached = after.groupBy("source_file").agg(F.max("_reach").alias("done_through"))
    new_front = (
        frontier.join(reached, "source_file", "full_outer")
        .select(
            "source_file",
            F.greatest(F.coalesce(frontier["done_through"], F.lit(0)), F.coalesce(reached["done_through"], F.lit(0)))
            .cast("bigint")
            .alias("done_through"),
            frontier["last_header"].alias("_old_header"),
        )
        .join(new_last, "source_file", "left")
        .select("source_file", "done_through", F.coalesce("last_header", "_old_header").alias("last_header"))
    )
    return rows, new_front, waiting


def ingest_raw_lines(spark: SparkSession, lines: DataFrame, log: BatchLog, checkpoint: str) -> StreamingQuery:
    """Raw download lines, arriving in any order, into rating rows.

    A line is held until every line from the start of its file up to it has
    arrived, so the nearest header above it is certain.  Each batch commits
    its rating rows together with the per-file frontier and the lines still
    held.
    """
    empty_front = spark.createDataFrame(
        [], "source_file STRING, done_through BIGINT, last_header STRUCT<header_line_no: BIGINT, title_id: BIGINT>"
    )
    empty_lines = spark.createDataFrame([], "source_file STRING, line_no BIGINT, value STRING")

    def step(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        previous = [v for v in log.committed_versions() if v < batch_id]
        if previous:
            frontier = log.frame(previous[-1], "frontier")
            waiting = log.frame(previous[-1], "waiting")
        else:
            frontier, waiting = empty_front, empty_lines
        pending = waiting.unionByName(batch.select("source_file", "line_no", "value"))
        rows, new_front, still = _resolve_lines(spark, frontier, pending)
        log.commit(batch_id, {"rows": rows, "frontier": new_front, "waiting": still})

    return (
        lines.select("source_file", "line_no", "value")
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def remine_batches(ratings: DataFrame, log: BatchLog, checkpoint: str, min_support: float) -> StreamingQuery:
    """Append each batch's (viewer, title) pairs and republish the frequent sets of everything so far."""
    spark = ratings.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        new_pairs = transactions(batch, "viewer_id", "title_id")
        history = log.all_rows("pairs")
        so_far = new_pairs if history is None else history.unionByName(new_pairs).distinct()
        result = mine_itemsets(so_far, min_support).itemsets.select(*ITEMSET_COLUMNS)
        log.commit(batch_id, {"pairs": new_pairs, "itemsets": result})

    return (
        ratings.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
