"""Reports on top of mining: comparisons, similar titles, orders of rating, clean ratings.

As in the other jobs, a viewer is a basket, rows without a viewer are dropped
first and a cutoff is strict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.jobs.files import PER_BLOCK_CUTOFF, block_ratings, earlier_itemsets, raw_lines, support_of
from cobasket.jobs.ratings import CUTOFF, HOLDOUT_FILE, STRICT_CUTOFF, ratings, viewer_rows, viewer_titles
from cobasket.jobs.tables import table
from cobasket.operators.baskets import (
    build_baskets,
    item_support,
    keep_frequent_items,
    passes,
    support_ratio,
    transactions,
)
from cobasket.operators.materialize import materialize
from cobasket.operators.mining import ITEMSET_COLUMNS, Universe, level_one
from cobasket.operators.pairs import most_similar, pair_counts
from cobasket.operators.sequences import frequent_sequences
from cobasket.operators.sizing import broadcast_if_small
from cobasket.plans.pipeline import mine, mine_per_block
from cobasket.session import run_folder
from cobasket.sources.lines import write_iterations
from cobasket.sources.raw import parse_raw_lines
from cobasket.streaming.commits import BatchLog


def mine_download_per_block(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: float = PER_BLOCK_CUTOFF
) -> DataFrame:
    """Mine the raw download with per-block counting and write each level to ``output/iteration_k``.

    Every header line opens a block of its own.  ``output`` must not hold
    results yet; without it a new folder under the checkpoint folder is used.
    """
    rows = parse_raw_lines(raw_lines(spark, data_dir), keep=("header_line_no",))
    lines = rows.select(
        F.col("viewer_id").alias("basket_id"),
        F.col("title_id").alias("item"),
        F.struct("source_file", "header_line_no").alias("block_id"),
    )
    result = mine_per_block(lines, cutoff, track_levels=True)
    write_iterations(result, output or run_folder(spark, "mine-download-per-block"))
    return result.itemsets.select(*ITEMSET_COLUMNS)


def itemsets_by_release_decade(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Each release decade of the catalog mined on its own, with its own N."""
    decade = (F.floor(F.col("release_year") / 10) * 10).cast("int")
    catalog = table(spark, data_dir, "titles").where(F.col("release_year").isNotNull())
    rows = viewer_rows(spark, data_dir).join(catalog.select("title_id", decade.alias("release_decade")), "title_id")
    return mine(rows, cutoff, group_cols=["release_decade"]).itemsets.select("release_decade", *ITEMSET_COLUMNS)


def changes_since_earlier_run(spark: SparkSession, data_dir: str, cutoff: float = STRICT_CUTOFF) -> DataFrame:
    """Title sets kept, new or gone between an earlier run's files and the ratings of today."""
    old = materialize(
        earlier_itemsets(spark, data_dir)
        .where(F.col("support").isNotNull())
        .select("itemset", F.col("support").alias("old_support"))
    )
    today = mine(ratings(spark, data_dir), cutoff).itemsets.select("itemset", F.col("support").alias("_today"))
    counted = support_of(spark, data_dir, old.select("itemset")).select("itemset", F.col("support").alias("_counted"))
    change = (
        F.when(F.col("old_support").isNull(), "new").when(F.col("_today").isNull(), "gone").otherwise("kept")
    )
    return old.join(today, "itemset", "full").join(counted, "itemset", "left").select(
        "itemset",
        F.size("itemset").cast("int").alias("k"),
        "old_support",
        F.coalesce("_today", "_counted", F.lit(0.0)).alias("new_support"),
        change.alias("change"),
    )


def title_sequences(spark: SparkSession, data_dir: str, cutoff: float = 0.02) -> DataFrame:
    """Orders of titles, first one then a later one, that enough viewers followed."""
    rows = viewer_rows(spark, data_dir).where(F.col("rated_on").isNotNull())
    dated = rows.select(
        F.col("viewer_id").alias("basket_id"), F.col("title_id").alias("item"), F.col("rated_on").alias("day")
    )
    return frequent_sequences(dated, cutoff)


def similar_titles(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """For every title the ``top`` titles whose viewers overlap most with its own."""
    tx = viewer_titles(spark, data_dir)
    found = most_similar(pair_counts(build_baskets(tx)), item_support(tx), top)
    return found.withColumnsRenamed({"item": "title_id", "similar_item": "similar_title_id"})


def judged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the ``reason`` why they can't be used, null for usable ones."""
    rows = ratings(spark, data_dir).where(F.col("source_file") != HOLDOUT_FILE)
    reason = (
        F.when(F.col("viewer_id").isNull(), "no viewer")
        .when(F.col("rated_on").isNull(), "no date")
        .when(F.col("rating").isNull(), "no rating")
        .when(~F.col("rating").between(1, 5), "rating out of range")
    )
    return rows.withColumn("reason", reason)


def latest_ratings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One current rating per viewer and title; unusable rows go to a quarantine table.

    Both tables, ``ratings`` and ``quarantine``, are kept in the folder
    ``output``; a rerun replaces both at once.  The latter holds the rows as they
    are and adds ``reason``.
    """
    judged = judged_ratings(spark, data_dir)
    latest = F.max(F.struct("rated_on", "ingested_at", "rating")).alias("last")
    current = judged.where(F.col("reason").isNull()).groupBy("viewer_id", "title_id").agg(latest)
    tables = {
        "ratings": current.select("viewer_id", "title_id", "last.rating", "last.rated_on", "last.ingested_at"),
        "quarantine": judged.where(F.col("reason").isNotNull()),
    }
    log = BatchLog(spark, output or run_folder(spark, "latest-ratings"))
    return log.frame(log.replace(tables), "ratings")


def pair_support_by_year(spark: SparkSession, data_dir: str, cutoff: float = 0.01) -> DataFrame:
    """Support of every pair of a year's frequent titles, and in how many years the pair is frequent."""
    rows = viewer_rows(spark, data_dir).where(F.col("rated_on").isNotNull())
    by_year = rows.withColumn("year", F.year("rated_on").cast("int"))
    tx = materialize(transactions(by_year, "viewer_id", "title_id", ["year"]))
    universe = Universe.of(tx, cutoff, ["year"])
    first = materialize(level_one(tx, universe).select("year", F.get("itemset", 0).alias("item")))
    baskets = build_baskets(keep_frequent_items(tx, first, first.count(), ["year", "item"]), ["year"])
    counted = universe.attach(pair_counts(baskets, ["year"])).withColumn(
        "support", support_ratio(F.col("n_both"), F.col("n_baskets"))
    )
    frequent = passes(F.col("support"), F.col("min_support"))
    years = F.sum(F.col("frequent").cast("int")).over(Window.partitionBy("itemset")).cast("int")
    return counted.select(
        "year",
        F.array("a", "b").alias("itemset"),
        F.col("n_both").alias("support_count"),
        "support",
        frequent.alias("frequent"),
    ).withColumn("frequent_years", years)


def rule_lift(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Rules of the ratings table with lift and leverage beside their confidence."""
    result = mine(ratings(spark, data_dir), cutoff)
    supports = broadcast_if_small(result.itemsets.select("itemset", F.col("support").alias("_of")), result.n_itemsets)
    antecedents = supports.withColumnsRenamed({"itemset": "antecedent", "_of": "_antecedent"})
    consequents = supports.withColumnsRenamed({"itemset": "_single", "_of": "_consequent"})
    return (
        result.rules()
        .join(antecedents, "antecedent")
        .withColumn("_single", F.array("consequent"))
        .join(consequents, "_single")
        .select(
            "antecedent",
            "consequent",
            "k",
            "support",
            "confidence",
            (F.col("confidence") / F.col("_consequent")).alias("lift"),
            (F.col("support") - F.col("_antecedent") * F.col("_consequent")).alias("leverage"),
        )
    )


def split_block_titles(spark: SparkSession, data_dir: str, cutoff: float = PER_BLOCK_CUTOFF) -> DataFrame:
    """Titles of which some blocks pass per-block counting and others fail, and the viewers lost by it."""
    rows = block_ratings(spark, data_dir).where(F.col("viewer_id").isNotNull())
    universe = Universe.of(rows.select(F.col("viewer_id").alias("basket_id")), cutoff)
    blocks = universe.attach(rows.groupBy("title_id", "block_id").agg(F.count(F.lit(1)).alias("n_lines"))).select(
        "title_id",
        "block_id",
        passes(support_ratio(F.col("n_lines"), F.col("n_baskets")), F.col("min_support")).alias("passed"),
    )
    blocks = materialize(blocks)
    split = materialize(
        blocks.groupBy("title_id")
        .agg(F.count(F.lit(1)).alias("n_blocks"), F.count_if("passed").alias("n_passing"))
        .where((F.col("n_passing") > 0) & (F.col("n_passing") < F.col("n_blocks")))
    )
    of_split = blocks.join(split.select("title_id"), "title_id", "left_semi").select("block_id", "passed")
    viewers = (
        rows.join(broadcast_if_small(of_split, of_split.count()), "block_id")
        .groupBy("title_id", "viewer_id")
        .agg(F.bool_or("passed").alias("stays"))
        .groupBy("title_id")
        .agg(F.count(F.lit(1)).alias("n_viewers"), F.count_if(~F.col("stays")).alias("n_viewers_lost"))
    )
    return split.join(viewers, "title_id").select("title_id", "n_blocks", "n_passing", "n_viewers", "n_viewers_lost")
