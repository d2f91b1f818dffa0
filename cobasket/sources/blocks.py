"""Rating block records: a ``T:`` header line, then one rating line per row.

Block files separate records with a blank line, so Spark's text reader with
``lineSep="\\n\\n"`` yields one record per row and splits large files on
record boundaries by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.formatting import rating_line
from cobasket.functions.parsing import clean_line, header_id, rating_fields

RATING_COLUMNS = ["title_id", "viewer_id", "rating", "rated_on", "block_id"]
RECORD_SEPARATOR = "\n\n"


def explode_rating_blocks(df: DataFrame, body_col: str = "body", keep: Sequence[str] = ("block_id",)) -> DataFrame:
    """One row per rating line of each record, carrying the record's title.

    The body is split at newlines and empty lines are dropped; the first line
    left must be the header ``T:``.  Other lines are ``viewer,rating,date``
    or ``viewer,date``.  A record that is empty or a header alone gives no
    rows.  A non-numeric title or viewer id fails the job, also that of a header alone.  Records are
    neither merged nor deduplicated.
    """
    lines = F.filter(F.split(F.col(body_col), "\n"), lambda x: clean_line(x) != "")
    records = df.select(*keep, lines.alias("_lines"))
    # A lone header gives no rows, but reading it fails if it isn't one.
    lone = F.when(F.size("_lines") == 1, header_id(clean_line(F.get("_lines", 0))).isNull())
    records = records.where(F.coalesce(lone, F.size("_lines") > 1))
    with_title = records.select(
        *keep,
        header_id(clean_line(F.get("_lines", 0))).alias("title_id"),
        F.explode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_line"),
    )
    viewer, rating, rated_on = rating_fields(clean_line(F.col("_line")))
    return with_title.select(
        "title_id",
        viewer.alias("viewer_id"),
        rating.alias("rating"),
        rated_on.alias("rated_on"),
        *keep,
    )


def read_rating_blocks(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read block files (one or several paths, concatenated) into rating rows.

    ``block_id`` identifies the record: a hash of its file, its split and its
    position inside that split.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep=RECORD_SEPARATOR)
    records = raw.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
    ).select(
        F.col("value").alias("body"),
        F.xxhash64("_file", "_start", "_seq").alias("block_id"),
    )
    return explode_rating_blocks(records, "body", ("block_id",)).select(*RATING_COLUMNS)


def rating_blocks(ratings: DataFrame) -> DataFrame:
    """One record per ``(block_id, title_id)``: ``T:`` then one line per rating.

    Lines are ``viewer,rating,yyyy-MM-dd`` with an empty field for a null
    value; repeated rows stay repeated; line order inside a body is free.
    """
    lines = ratings.select(
        "block_id",
        "title_id",
        rating_line(F.col("viewer_id"), F.col("rating"), F.col("rated_on")).alias("_line"),
    )
    grouped = lines.groupBy("block_id", "title_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.collect_list("_line").alias("_lines")
    )
    return grouped.select(
        "block_id",
        "title_id",
        "n_lines",
        F.concat(F.col("title_id").cast("string"), F.lit(":\n"), F.array_join("_lines", "\n")).alias("body"),
    )


def write_rating_blocks(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rating rows as text: the records of :func:`rating_blocks`, separated by one blank line.

    The lines of a record are sorted next to each other and written one by one,
    so the record of a very popular title never has to fit in memory.
    """
    key = ["block_id", "title_id"]
    lines = ratings.select(
        *key, F.lit(1).alias("_order"), rating_line(F.col("viewer_id"), F.col("rating"), F.col("rated_on")).alias("value")
    )
    header = F.struct(F.lit(0).alias("_order"), F.concat(F.col("title_id").cast("string"), F.lit(":")).alias("value"))
    blank = F.struct(F.lit(2).alias("_order"), F.lit("").alias("value"))
    frame = ratings.select(*key).distinct().select(*key, F.inline(F.array(header, blank)))
    in_place = lines.unionByName(frame).repartition(*key).sortWithinPartitions(*key, "_order")
    in_place.select("value").write.mode(mode).text(path)
