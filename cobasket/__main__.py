"""Command line: mine rating files or a table and write the results per level.

    python -m cobasket --input ratings/ --layout blocks --cutoff 0.1 --output out/

``--layout`` is ``blocks`` (blank-line-separated block files), ``raw``
(the download with header lines) or ``parquet`` (a table with viewer and
title columns).  Itemsets, rules and kept baskets go to ``<output>/itemsets``,
``<output>/rules`` and ``<output>/baskets``, each split into ``k=<level>``
folders, as Parquet or as the text line formats.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.plans.pipeline import mine
from cobasket.sources.blocks import read_rating_blocks
from cobasket.sources.lines import write_results
from cobasket.sources.raw import read_raw_ratings


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m cobasket", description="Frequent itemsets and rules on Spark.")
    p.add_argument("--input", required=True, nargs="+", help="files or folders to read")
    p.add_argument("--layout", choices=["blocks", "raw", "parquet"], default="blocks")
    p.add_argument("--output", required=True, help="folder for the results (must not exist)")
    p.add_argument("--cutoff", type=float, default=0.1, help="strict support cutoff")
    p.add_argument("--max-size", type=int, default=None, help="largest itemset size")
    p.add_argument("--max-item-id", type=int, default=None, help="inclusive item id cap")
    p.add_argument("--max-basket-id", type=int, default=None, help="exclusive basket id cap")
    p.add_argument("--per-block", action="store_true", help="count level one per block")
    p.add_argument("--basket-col", default="viewer_id")
    p.add_argument("--item-col", default="title_id")
    p.add_argument("--format", choices=["parquet", "text"], default="parquet")
    return p


def _read(spark: SparkSession, layout: str, paths: list[str]) -> DataFrame:
    if layout == "blocks":
        return read_rating_blocks(spark, paths)
    if layout == "raw":
        return read_raw_ratings(spark, paths)
    return spark.read.parquet(*paths)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict[str, str]:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName("cobasket").getOrCreate()
    rows = _read(spark, args.layout, args.input)
    result = mine(
        rows,
        args.cutoff,
        basket_col=args.basket_col,
        item_col=args.item_col,
        max_size=args.max_size,
        max_item_id=args.max_item_id,
        max_basket_id=args.max_basket_id,
        per_block=args.per_block,
        track_levels=True,
    )
    kept = None
    for k, df in result.kept_baskets.items():
        part = df.select("basket_id", "items", F.lit(k).cast("int").alias("k"))
        kept = part if kept is None else kept.unionByName(part)
    outputs = {"itemsets": result.itemsets, "rules": result.rules()}
    if kept is not None:
        outputs["baskets"] = kept
    return write_results(outputs, args.output, fmt=args.format, mode="errorifexists")


if __name__ == "__main__":
    main()
