"""Jobs over the parsed ratings table ``title_ratings``.

A viewer is a basket and the titles it rated are its items.  Rows with a
null viewer are dropped before anything is counted; repeated rows and
re-ratings count once.  N, the number of distinct viewers, is the
denominator of every support, and a set is frequent when its support is
strictly above the cutoff in double precision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cobasket.jobs.tables import table
from cobasket.operators.baskets import (
    build_baskets,
    cap_baskets,
    cap_items,
    count_baskets,
    distinct_baskets,
    item_support,
    keep_frequent_items,
    passes,
    support_ratio,
    transactions,
)
from cobasket.operators.candidates import generate_candidates
from cobasket.operators.counting import match_itemsets, prune_baskets
from cobasket.operators.materialize import materialize
from cobasket.operators.mining import ITEMSET_COLUMNS, Universe, level_one
from cobasket.plans.pipeline import mine

RATING_COLUMNS = ["title_id", "viewer_id", "rating", "rated_on", "source_file", "block_id", "ingested_at"]
HOLDOUT_FILE = "holdout.txt"
# Cutoffs of the standard runs.
CUTOFF = 0.1
STRICT_CUTOFF = 0.15


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "title_ratings")


def viewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows that belong to a viewer."""
    return ratings(spark, data_dir).where(F.col("viewer_id").isNotNull())


def viewer_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(basket_id, item)`` pairs: each viewer's rated titles."""
    return transactions(ratings(spark, data_dir), "viewer_id", "title_id")


def count_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """N: the exact number of distinct viewers."""
    return count_baskets(viewer_titles(spark, data_dir).select("basket_id"))


def cap_titles(spark: SparkSession, data_dir: str, max_title_id: int = 10000) -> DataFrame:
    """Ratings of titles with id at most the cap (inclusive)."""
    return cap_items(ratings(spark, data_dir), max_title_id, "title_id").select(*RATING_COLUMNS)


def cap_viewers(spark: SparkSession, data_dir: str, max_viewer_id: int = 20000) -> DataFrame:
    """Ratings of viewers with id below the cap (exclusive); null viewers dropped."""
    return cap_baskets(viewer_rows(spark, data_dir), max_viewer_id, "viewer_id").select(*RATING_COLUMNS)


def _title_support(tx: DataFrame) -> DataFrame:
    universe = Universe.of(tx, 0.0)
    return universe.attach(item_support(tx)).select(
        F.col("item").alias("title_id"),
        F.col("support_count").cast("bigint"),
        support_ratio(F.col("support_count"), F.col("n_baskets")).alias("support"),
    )


def title_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers per title and their share of all viewers, no cutoff."""
    return _title_support(viewer_titles(spark, data_dir))


def title_support_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (title, block) over N: the per-block counting of level one."""
    rows = viewer_rows(spark, data_dir)
    universe = Universe.of(transactions(rows, "viewer_id", "title_id"), 0.0)
    per_block = rows.groupBy("title_id", "block_id").agg(F.count(F.lit(1)).alias("line_count"))
    return universe.attach(per_block).select(
        "title_id",
        "block_id",
        F.col("line_count").cast("bigint"),
        support_ratio(F.col("line_count"), F.col("n_baskets")).alias("support"),
    )


def filter_title_support(spark: SparkSession, data_dir: str, cutoff: float = STRICT_CUTOFF) -> DataFrame:
    """Titles whose support is strictly above the cutoff."""
    return _title_support(viewer_titles(spark, data_dir)).where(passes(F.col("support"), F.lit(cutoff)))


def _frequent_titles(tx: DataFrame, cutoff: float):
    universe = Universe.of(tx, cutoff)
    first = materialize(level_one(tx, universe))
    return universe, first, first.count()


def keep_frequent_titles(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Every rating row (with a viewer) of a frequent title, unchanged."""
    rows = viewer_rows(spark, data_dir)
    _, first, n_first = _frequent_titles(transactions(rows, "viewer_id", "title_id"), cutoff)
    titles = first.select(F.get("itemset", 0).alias("title_id"))
    return keep_frequent_items(rows, titles, n_first, ["title_id"]).select(*RATING_COLUMNS)


def _frequent_baskets(spark: SparkSession, data_dir: str, cutoff: float):
    tx = viewer_titles(spark, data_dir)
    universe, first, n_first = _frequent_titles(tx, cutoff)
    items = first.select(F.get("itemset", 0).alias("item"))
    baskets = build_baskets(keep_frequent_items(tx, items, n_first, ["item"]))
    return universe, first, n_first, baskets


def build_viewer_baskets(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """One row per viewer with the sorted set of frequent titles it rated."""
    _, _, _, baskets = _frequent_baskets(spark, data_dir, cutoff)
    return baskets.select("basket_id", "items")


def distinct_viewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many viewers share exactly the same set of rated titles."""
    return distinct_baskets(build_baskets(viewer_titles(spark, data_dir)))


def _pair_candidates(first: DataFrame, n_first: int) -> DataFrame:
    return materialize(generate_candidates(first.select("itemset"), n_rows=n_first))


def candidate_pair_support(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Support of every pair of frequent titles held by a viewer, frequent or not."""
    from cobasket.operators.counting import BasketIndex

    universe, first, n_first, baskets = _frequent_baskets(spark, data_dir, cutoff)
    pairs = _pair_candidates(first, n_first)
    index = BasketIndex(baskets, keep_baskets=False, n_baskets=universe.n_baskets)
    counts = index.support(pairs, pairs.count(), 2)
    with_n = universe.attach(counts).withColumn("support", support_ratio(F.col("support_count"), F.col("n_baskets")))
    return with_n.select(
        "itemset", "support_count", "support", passes(F.col("support"), F.col("min_support")).alias("frequent")
    )


def match_baskets_to_candidates(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Every (viewer, candidate pair) with both titles rated by the viewer."""
    _, first, n_first, baskets = _frequent_baskets(spark, data_dir, cutoff)
    pairs = _pair_candidates(first, n_first)
    return match_itemsets(baskets, pairs)


def prune_viewer_baskets(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Baskets of frequent titles that hold at least one candidate pair, unchanged."""
    _, first, n_first, baskets = _frequent_baskets(spark, data_dir, cutoff)
    pairs = _pair_candidates(first, n_first)
    return prune_baskets(baskets, pairs)


def mine_title_ratings(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """All frequent title sets of the ratings table."""
    return mine(ratings(spark, data_dir), cutoff).itemsets.select(*ITEMSET_COLUMNS)


def title_rating_rules(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """One-consequent rules of every frequent title set of the ratings table."""
    return mine(ratings(spark, data_dir), cutoff).rules()


def training_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.05) -> DataFrame:
    """Frequent title sets of the training files only (holdout rows left out)."""
    rows = ratings(spark, data_dir).where(F.col("source_file") != HOLDOUT_FILE)
    return mine(rows, cutoff).itemsets.select(*ITEMSET_COLUMNS)


def itemsets_up_to_size(spark: SparkSession, data_dir: str, cutoff: float = 0.01, max_size: int = 3) -> DataFrame:
    """Frequent title sets of at most ``max_size`` titles at a low cutoff."""
    return mine(ratings(spark, data_dir), cutoff, max_size=max_size).itemsets.select(*ITEMSET_COLUMNS)


def liked_title_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.05) -> DataFrame:
    """Frequent sets of titles rated 4 or 5; other ratings are dropped first."""
    rows = ratings(spark, data_dir).where(F.col("rating").isin(4, 5))
    return mine(rows, cutoff).itemsets.select(*ITEMSET_COLUMNS)


def itemsets_by_year(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Each calendar year of rating mined on its own, with its own N."""
    rows = ratings(spark, data_dir).where(F.col("rated_on").isNotNull()).withColumn(
        "year", F.year("rated_on").cast("int")
    )
    result = mine(rows, cutoff, group_cols=["year"])
    return result.itemsets.select("year", *ITEMSET_COLUMNS)


def mine_capped_catalog(
    spark: SparkSession, data_dir: str, max_title_id: int = 10000, max_viewer_id: int = 20000, cutoff: float = CUTOFF
) -> DataFrame:
    """Mining under an inclusive title cap and an exclusive viewer cap; N counts capped viewers."""
    result = mine(ratings(spark, data_dir), cutoff, max_item_id=max_title_id, max_basket_id=max_viewer_id)
    return result.itemsets.select(*ITEMSET_COLUMNS)


# Viewer caps and cutoffs mined side by side by the cap sweep.
SWEEP_SETTINGS = [(10000, 0.15), (20000, 0.15), (20000, 0.1), (40000, 0.1)]


def cap_sweep_summary(spark: SparkSession, data_dir: str, max_title_id: int = 10000) -> DataFrame:
    """N and frequent sets per level under several viewer caps and cutoffs, mined together."""
    settings = F.array(
        *[F.struct(F.lit(cap).cast("bigint").alias("viewer_cap"), F.lit(c).cast("double").alias("cutoff")) for cap, c in SWEEP_SETTINGS]
    )
    rows = cap_items(viewer_rows(spark, data_dir), max_title_id, "title_id").select("viewer_id", "title_id")
    per_setting = (
        rows.select("viewer_id", "title_id", F.explode(settings).alias("_s"))
        .select("viewer_id", "title_id", "_s.viewer_cap", "_s.cutoff")
        .where(F.col("viewer_id") < F.col("viewer_cap"))
    )
    tx = transactions(per_setting, "viewer_id", "title_id", ["viewer_cap", "cutoff"])
    groups = ["viewer_cap", "cutoff"]
    universe = Universe(count_baskets(tx, groups).withColumn("min_support", F.col("cutoff")), groups)
    from cobasket.operators.mining import mine_itemsets

    result = mine_itemsets(tx, group_cols=groups, universe=universe)
    per_level = result.itemsets.groupBy(*groups, "k").agg(F.count(F.lit(1)).cast("bigint").alias("n_frequent"))
    return per_level.join(universe.table.select(*groups, "n_baskets"), groups).select(
        "viewer_cap", "cutoff", F.col("n_baskets").cast("bigint"), "k", "n_frequent"
    )


def level_summary_report(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Candidates, frequent sets and kept baskets of each level of the plain level-wise run."""
    return mine(ratings(spark, data_dir), cutoff, track_levels=True).summary()


def recommend_titles(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, top: int = 3) -> DataFrame:
    """Up to ``top`` unrated titles per viewer whose rules fire, best confidence first."""
    from cobasket.operators.recommend import recommend

    result = mine(ratings(spark, data_dir), cutoff)
    rules = materialize(result.rules())
    singles = result.levels[1].select(F.get("itemset", 0).alias("item"), "support")
    # Rules hold frequent titles only, and so do the baskets of the run.
    return recommend(result.baskets, rules, rules.count(), top, singles, singles.count())


def holdout_rule_hits(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """How often a rule learned on training rows is asked about in the holdout rows."""
    from cobasket.operators.recommend import rule_hits

    rows = viewer_rows(spark, data_dir)
    training = rows.where(F.col("source_file") != HOLDOUT_FILE)
    holdout = rows.where(F.col("source_file") == HOLDOUT_FILE)
    result = mine(training, cutoff)
    rules = materialize(result.rules())
    singles = result.levels[1].select(F.get("itemset", 0).alias("item"), "support")
    return rule_hits(
        result.baskets,
        transactions(holdout, "viewer_id", "title_id"),
        rules,
        rules.count(),
        singles,
        singles.count(),
    )


def rules_with_title_names(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Rules of the ratings table with catalog names beside the ids."""
    from cobasket.operators.recommend import name_rules

    rules = materialize(mine(ratings(spark, data_dir), cutoff).rules())
    return name_rules(rules, table(spark, data_dir, "titles"))


def write_title_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows as block records, written as text separated by blank lines."""
    from cobasket.session import run_folder
    from cobasket.sources.blocks import rating_blocks, write_rating_blocks

    rows = viewer_rows(spark, data_dir)
    folder = run_folder(spark, "rating-blocks")
    write_rating_blocks(rows, f"{folder}/text")
    rating_blocks(rows).write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")


def write_viewer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each viewer's distinct titles as a ``viewer<TAB>t1,t2`` text line."""
    from cobasket.session import run_folder
    from cobasket.sources.lines import basket_lines

    lines = basket_lines(build_baskets(viewer_titles(spark, data_dir)))
    folder = run_folder(spark, "viewer-baskets")
    lines.write.parquet(f"{folder}/lines")
    written = spark.read.parquet(f"{folder}/lines")
    written.select("line").write.text(f"{folder}/text")
    return written.select(F.col("basket_id").alias("viewer_id"), "line")


def write_itemset_lines(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Frequent sets of the ratings table as ``t1,t2<TAB>support`` lines, a folder per level."""
    from cobasket.session import run_folder
    from cobasket.sources.lines import read_level_lines, write_itemsets

    folder = run_folder(spark, "itemset-lines")
    write_itemsets(mine(ratings(spark, data_dir), cutoff).itemsets, folder, mode="errorifexists")
    return read_level_lines(spark, folder)


def write_rule_lines(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Rules of the ratings table as ``[a, b] -> c<TAB>confidence`` lines, a folder per level."""
    from cobasket.session import run_folder
    from cobasket.sources.lines import read_level_lines, write_rules

    folder = run_folder(spark, "rule-lines")
    write_rules(mine(ratings(spark, data_dir), cutoff).rules(), folder, mode="errorifexists")
    return read_level_lines(spark, folder)


def write_results_by_level(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, output: str | None = None
) -> DataFrame:
    """Frequent sets, rules and kept baskets written to the folder ``output``, split by level, and counted back.

    A second run with the same folder replaces the first.
    """
    from cobasket.session import run_folder
    from cobasket.streaming.commits import BatchLog

    result = mine(ratings(spark, data_dir), cutoff, track_levels=True)
    outputs = {"itemsets": result.itemsets, "rules": result.rules()}
    kept = [df.select("basket_id", "items", F.lit(k).alias("k")) for k, df in result.kept_baskets.items() if k > 1]
    if kept:
        outputs["baskets"] = reduce(DataFrame.unionByName, kept)
    log = BatchLog(spark, output or run_folder(spark, "results-by-level"))
    version = log.replace(outputs, split_by=["k"])
    counts = [
        log.frame(version, name, df.schema).groupBy("k").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "k", "rows")
        for name, df in outputs.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def resume_mining_after_stop(
    spark: SparkSession, data_dir: str, cutoff: float = CUTOFF, stop_after: int = 2, folder: str | None = None
) -> DataFrame:
    """Mine with per-level commits, stop after ``stop_after`` levels, then resume to the end.

    A run that really stopped is continued by naming its ``folder`` again.
    """
    from cobasket.plans.resume import LevelStore, frequent_from_store, mine_resumable
    from cobasket.session import run_folder

    store = LevelStore(spark, folder or run_folder(spark, "resumable-mining"))
    tx = viewer_titles(spark, data_dir)
    mine_resumable(tx, cutoff, store, stop_after_level=stop_after)
    mine_resumable(tx, cutoff, store)
    return frequent_from_store(store)


def approx_title_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct viewers per title (HyperLogLog++, about 1% error)."""
    from cobasket.operators.approx import approx_item_baskets

    rows = ratings(spark, data_dir).select(F.col("viewer_id").alias("basket_id"), F.col("title_id").alias("item"))
    return approx_item_baskets(rows.where(F.col("basket_id").isNotNull())).select(
        F.col("item").alias("title_id"), F.col("est_baskets").alias("est_viewers")
    )


def approx_viewer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct viewers, to size a run."""
    from cobasket.operators.approx import approx_basket_count

    return approx_basket_count(ratings(spark, data_dir), "viewer_id")


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Frequent title sets estimated from a sample of viewers, within 0.01 of the exact support."""
    from cobasket.operators.approx import sampled_itemsets

    return sampled_itemsets(viewer_titles(spark, data_dir), cutoff, max_error=0.01)
