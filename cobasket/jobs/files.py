"""Jobs over rating files and the files of an earlier run.

``title_blocks`` holds block-file records (one per row), ``rating_lines``
the raw download line by line, ``level_lines`` the itemset files an earlier
run wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.jobs.tables import table
from cobasket.operators.baskets import build_baskets, support_ratio, transactions
from cobasket.operators.candidates import generate_candidates
from cobasket.operators.counting import count_support
from cobasket.operators.materialize import materialize_counted
from cobasket.operators.mining import ITEMSET_COLUMNS, Universe
from cobasket.operators.rules import association_rules as rules_of
from cobasket.plans.pipeline import mine, mine_per_block
from cobasket.session import run_folder
from cobasket.sources.blocks import RATING_COLUMNS, explode_rating_blocks, read_rating_blocks
from cobasket.sources.lines import parse_itemset_lines, read_level_lines, rule_lines, write_results
from cobasket.sources.raw import (
    check_rating_lines as check_lines,
    parse_raw_lines,
    raw_to_blocks,
    read_holdout_lines as holdout_of,
    write_block_files,
)
from cobasket.streaming.commits import BatchLog

CUTOFF = 0.1
PER_BLOCK_CUTOFF = 0.15
HOLDOUT_PREFIX = "qualifying"


def block_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows of every block record."""
    return explode_rating_blocks(table(spark, data_dir, "title_blocks")).select(*RATING_COLUMNS)


def read_rating_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse block records into one row per rating line, each with its block's title."""
    return block_ratings(spark, data_dir)


def _write_levels(spark: SparkSession, name: str, result, with_baskets: bool = False) -> str:
    """Write frequent sets, rules (and kept baskets) of a run as folders per level."""
    folder = run_folder(spark, name)
    outputs = {"itemsets": result.itemsets, "rules": result.rules()}
    if with_baskets:
        kept = None
        for k, df in result.kept_baskets.items():
            part = df.select("basket_id", "items", F.lit(k).cast("int").alias("k"))
            kept = part if kept is None else kept.unionByName(part)
        if kept is not None:
            outputs["baskets"] = kept
    write_results(outputs, folder, fmt="text", mode="errorifexists")
    return folder


def _mine_blocks(spark: SparkSession, data_dir: str, cutoff: float, write: bool):
    rows = block_ratings(spark, data_dir)
    result = mine(rows, cutoff, track_levels=write)
    if write:
        _write_levels(spark, "mine-rating-blocks", result, with_baskets=True)
    return result


def mine_rating_blocks(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """The main job: read block records, mine every level, write each level's outputs."""
    return _mine_blocks(spark, data_dir, cutoff, write=True).itemsets.select(*ITEMSET_COLUMNS)


def mine_rating_blocks_rules(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Rules of the main block-file job."""
    return _mine_blocks(spark, data_dir, cutoff, write=False).rules()


def _per_block(spark: SparkSession, data_dir: str, cutoff: float, write: bool):
    lines = block_ratings(spark, data_dir).select(
        F.col("viewer_id").alias("basket_id"), F.col("title_id").alias("item"), "block_id"
    )
    result = mine_per_block(lines, cutoff)
    if write:
        _write_levels(spark, "mine-per-block", result)
    return result


def mine_per_block_counts(spark: SparkSession, data_dir: str, cutoff: float = PER_BLOCK_CUTOFF) -> DataFrame:
    """Per-block counting: level one per block by line count, later levels by distinct viewers."""
    return _per_block(spark, data_dir, cutoff, write=True).itemsets.select(*ITEMSET_COLUMNS)


def mine_per_block_rules(spark: SparkSession, data_dir: str, cutoff: float = PER_BLOCK_CUTOFF) -> DataFrame:
    """Rules under per-block counting; a single title's support is its largest passing block's."""
    return _per_block(spark, data_dir, cutoff, write=False).rules()


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "rating_lines").select("source_file", "line_no", "value")


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw download as rating rows, each with the title of its header."""
    return parse_raw_lines(raw_lines(spark, data_dir))


def read_holdout_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout files: which viewer is asked about which title, on which date."""
    lines = raw_lines(spark, data_dir).where(F.col("source_file").startswith(HOLDOUT_PREFIX))
    return holdout_of(lines)


def check_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the raw download a run would reject or that breaks the layout."""
    return check_lines(raw_lines(spark, data_dir))


def convert_raw_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block records from the raw download, written as blank-line-separated files per source file."""
    blocks = raw_to_blocks(raw_lines(spark, data_dir))
    folder = run_folder(spark, "convert-raw-download")
    blocks.write.parquet(f"{folder}/records")
    written = spark.read.parquet(f"{folder}/records")
    write_block_files(written, f"{folder}/blocks", mode="errorifexists")
    return written


def mine_raw_download(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Mine the raw download directly and write each level's sets and rules."""
    result = mine(read_raw_ratings(spark, data_dir), cutoff)
    _write_levels(spark, "mine-raw-download", result)
    return result.itemsets.select(*ITEMSET_COLUMNS)


def all_rating_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both layouts concatenated, without deduplication."""
    records = table(spark, data_dir, "title_blocks")
    blocks = explode_rating_blocks(records, keep=("source_file",)).select(
        F.lit("blocks").alias("layout"), "source_file", "title_id", "viewer_id", "rating", "rated_on"
    )
    raw = read_raw_ratings(spark, data_dir).select(
        F.lit("raw").alias("layout"), "source_file", "title_id", "viewer_id", "rating", "rated_on"
    )
    return blocks.unionByName(raw)


def mine_all_rating_files(spark: SparkSession, data_dir: str, cutoff: float = CUTOFF) -> DataFrame:
    """Mine every rating file of both layouts together and write each level's sets and rules."""
    result = mine(all_rating_rows(spark, data_dir), cutoff)
    _write_levels(spark, "mine-all-rating-files", result)
    return result.itemsets.select(*ITEMSET_COLUMNS)


def rating_files_to_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load both layouts into one Parquet ratings table in the folder ``output``; a rerun replaces it."""
    log = BatchLog(spark, output or run_folder(spark, "ratings-table"))
    return log.frame(log.replace({"ratings": all_rating_rows(spark, data_dir)}), "ratings")


def level_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of an earlier run's itemset files as sets with their written support."""
    lines = table(spark, data_dir, "level_lines")
    return parse_itemset_lines(lines, "value", keep=("line_id", "level", "file_name"))


def read_itemset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_itemsets(spark, data_dir).select("line_id", "level", "file_name", "itemset", "k", "support")


def earlier_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each set of the files once, with its largest written support."""
    return level_itemsets(spark, data_dir).groupBy("itemset").agg(
        F.max("k").alias("k"), F.max("support").alias("support")
    )


def previous_run_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets per level, rules they imply, and the support range of each level."""
    sets = level_itemsets(spark, data_dir)
    per_level = sets.groupBy("level").agg(
        F.count_distinct("itemset").alias("n_itemsets"),
        F.min("support").alias("min_support"),
        F.max("support").alias("max_support"),
    )
    return per_level.select(
        F.col("level").cast("int"),
        F.col("n_itemsets").cast("bigint"),
        F.when(F.col("level") >= 2, F.col("n_itemsets") * F.col("level")).otherwise(F.lit(0)).cast("bigint").alias(
            "n_rules"
        ),
        "min_support",
        "max_support",
    )


def _candidates(spark: SparkSession, data_dir: str, prune: bool) -> DataFrame:
    sets = earlier_itemsets(spark, data_dir).select(F.col("k").alias("_level"), "itemset")
    n_rows = sets.agg(F.sum(F.size("itemset"))).first()[0] or 0
    cands = generate_candidates(sets, ["_level"], prune=prune, n_rows=n_rows)
    return cands.select("itemset", F.size("itemset").cast("int").alias("k"))


def generate_level_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates one larger from each level's sets, without subset pruning."""
    return _candidates(spark, data_dir, prune=False)


def generate_level_candidates_pruned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates one larger whose every subset one smaller is a set of the files."""
    return _candidates(spark, data_dir, prune=True)


def level_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules of an earlier run's sets, confidence from the supports as written."""
    return rules_of(earlier_itemsets(spark, data_dir))


def rule_lines_from_itemset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities lines recreated from itemset files, written as one folder per level."""
    lines = rule_lines(level_rules(spark, data_dir))
    folder = run_folder(spark, "rule-lines")
    lines.write.partitionBy("k").text(folder)
    return read_level_lines(spark, folder)


def support_of(spark: SparkSession, data_dir: str, sets: DataFrame) -> DataFrame:
    """``itemset, k, support_count, support`` of given title sets; a set that no viewer holds gives no row."""
    tx = transactions(table(spark, data_dir, "title_ratings"), "viewer_id", "title_id")
    baskets, n_baskets = materialize_counted(build_baskets(tx))
    universe = Universe.fixed(spark, n_baskets, 0.0)
    return universe.attach(count_support(baskets, sets, n_baskets=n_baskets)).select(
        "itemset",
        F.size("itemset").cast("int").alias("k"),
        "support_count",
        support_ratio(F.col("support_count"), F.col("n_baskets")).alias("support"),
    )


def count_candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewers of the ratings table holding every title of each set of the files."""
    return support_of(spark, data_dir, earlier_itemsets(spark, data_dir).select("itemset"))
