"""Basket, itemset and rule lines, and result folders split by level.

``basket<TAB>t1,t2``, ``t1,t2<TAB>support`` (``t1,t2`` for a candidate) and
``[a, b] -> c<TAB>confidence`` are the text formats of a mining run's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.functions.formatting import basket_line, canonical_set, itemset_line, rule_line


def _id_list(text, what: str):
    """Comma-separated decimal ids as a canonical set; a non-numeric id fails."""
    parts = F.filter(F.split(text, ","), lambda x: F.trim(x) != "")
    ids = F.transform(
        parts,
        lambda x: F.when(F.trim(x).rlike(r"^[0-9]+$"), F.trim(x).cast("bigint")).otherwise(
            F.raise_error(F.concat(F.lit(f"non-numeric {what}: "), x))
        ),
    )
    return canonical_set(ids)


def basket_lines(baskets: DataFrame) -> DataFrame:
    """``(basket_id, line)`` with the items ascending, joined by commas."""
    return baskets.select("basket_id", basket_line(F.col("basket_id"), F.array_sort("items")).alias("line"))


def write_baskets(baskets: DataFrame, path: str, mode: str = "overwrite") -> None:
    basket_lines(baskets).select("line").write.mode(mode).text(path)


def parse_basket_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """``basket<TAB>t1,t2`` lines into ``(basket_id, items)``; empty lines skipped."""
    non_empty = lines.where(F.trim(F.col(col)) != "")
    head = F.substring_index(F.col(col), "\t", 1)
    tail = F.when(F.col(col).contains("\t"), F.substring_index(F.col(col), "\t", -1)).otherwise(F.lit(""))
    basket = F.when(F.trim(head).rlike(r"^[0-9]+$"), F.trim(head).cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("non-numeric basket id: "), head))
    )
    return non_empty.select(basket.alias("basket_id"), _id_list(tail, "item id").alias("items"))


def read_baskets(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return parse_basket_lines(spark.read.text(path if isinstance(path, str) else list(path)))


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``(k, line)``; candidates (null support) are written without a tab."""
    return itemsets.select(
        F.size("itemset").cast("int").alias("k"),
        itemset_line(F.col("itemset"), F.col("support")).alias("line"),
    )


def write_itemsets(itemsets: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per level, ``k=1``, ``k=2``, ..., of itemset lines."""
    itemset_lines(itemsets).write.mode(mode).partitionBy("k").text(path)


def read_level_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(k, line)`` from a folder per level; no rows if no level was written."""
    text = spark.read.text(path)
    k = F.col("k") if "k" in text.columns else F.lit(None)
    return text.select(k.cast("int").alias("k"), F.col("value").alias("line"))


def parse_itemset_lines(lines: DataFrame, col: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """Itemset lines into ``(keep..., itemset, k, support)``.

    Empty lines are skipped.  The text before the tab is a comma list of
    items in any order, the text after it the support as written; a line
    without a tab is a candidate and gets a null support.
    """
    v = F.col(col)
    non_empty = lines.where(F.trim(v) != "")
    has_tab = v.contains("\t")
    items = _id_list(F.substring_index(v, "\t", 1), "item id")
    support = F.when(has_tab, F.trim(F.substring_index(v, "\t", -1)).cast("double"))
    parsed = non_empty.select(*keep, items.alias("itemset"), support.alias("support"))
    return parsed.select(*keep, "itemset", F.size("itemset").cast("int").alias("k"), "support")


def read_itemsets(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Itemset or candidate files (a folder per level or plain files)."""
    text = spark.read.text(path if isinstance(path, str) else list(path))
    return parse_itemset_lines(text)


def rule_lines(rules: DataFrame) -> DataFrame:
    """``(k, line)`` for rules ``(antecedent, consequent, k, confidence)``."""
    return rules.select(
        F.col("k").cast("int").alias("k"),
        rule_line(F.array_sort("antecedent"), F.col("consequent"), F.col("confidence")).alias("line"),
    )


def write_rules(rules: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One folder per level of rule lines."""
    rule_lines(rules).write.mode(mode).partitionBy("k").text(path)


def write_results(
    outputs: dict[str, DataFrame], path: str, fmt: str = "parquet", mode: str = "overwrite"
) -> dict[str, str]:
    """Write each output (itemsets, rules, baskets) under ``path/<name>``, split by ``k``.

    Parquet keeps the columns; ``fmt="text"`` writes the line formats.  Each
    output folder is replaced on a rerun.
    """
    written = {}
    for name, df in outputs.items():
        target = f"{path}/{name}"
        if fmt == "parquet":
            df.write.mode(mode).partitionBy("k").parquet(target)
        elif name == "itemsets":
            write_itemsets(df, target, mode)
        elif name == "rules":
            write_rules(df, target, mode)
        else:
            df.select("k", basket_line(F.col("basket_id"), F.array_sort("items")).alias("line")).write.mode(
                mode
            ).partitionBy("k").text(target)
        written[name] = target
    return written


def write_iterations(result, path: str) -> None:
    """Write the levels of a mining run as text: ``path/iteration_k/itemsets``, ``rules`` and ``baskets``.

    Rules start at level two; baskets are there for runs that track them.
    Fails where a level was written before.
    """
    rules = result.rules()
    for k, sets in result.levels.items():
        folder = f"{path}/iteration_{k}"
        itemset_lines(sets).select("line").write.text(f"{folder}/itemsets")
        if k > 1:
            rule_lines(rules.where(F.col("k") == k)).select("line").write.text(f"{folder}/rules")
        if k in result.kept_baskets:
            basket_lines(result.kept_baskets[k]).select("line").write.text(f"{folder}/baskets")
