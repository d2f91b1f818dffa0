"""Using mined rules: which rules fire for a basket, recommendations, hit rates, names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cobasket.operators.materialize import materialize
from cobasket.operators.sizing import BROADCAST_ROW_LIMIT, broadcast_if_small, chunks


def anchor_rules(rules: DataFrame, item_support: DataFrame | None = None, n_items: int = 0) -> DataFrame:
    """Rules with ``rule_id`` and ``item``, the item of the antecedent by which baskets find the rule.

    That is the rarest one where supports ``(item, support)`` are given, else
    the first.  A rare anchor meets few baskets, so fewer rules are checked.
    """
    numbered = materialize(rules.withColumn("rule_id", F.monotonically_increasing_id()))
    if item_support is None:
        return numbered.withColumn("item", F.get("antecedent", 0))
    supports = broadcast_if_small(item_support.select("item", "support"), n_items)
    per_item = numbered.select("rule_id", F.explode("antecedent").alias("item")).join(supports, "item", "left")
    rarest = per_item.groupBy("rule_id").agg(
        F.min_by("item", F.struct(F.coalesce("support", F.lit(0.0)), F.col("item"))).alias("item")
    )
    return materialize(numbered.join(rarest, "rule_id"))


def fired_rules(
    baskets: DataFrame, anchored: DataFrame, n_rules: int, keep: Sequence[str] = (), limit: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """``(basket_id, keep..., rule_id, consequent, confidence)`` for each rule whose
    antecedent the basket holds wholly and whose consequent it lacks.

    ``baskets`` holds ``(basket_id, items, keep...)`` as :func:`build_baskets`
    leaves them, hash-partitioned by basket.  A basket meets only the rules
    anchored on one of its items (see :func:`anchor_rules`); the rest of the
    rule is checked against the basket's items.  Rules are broadcast in checked
    chunks and the basket partitioning is kept, so nothing is shuffled.
    """
    exploded = baskets.select("basket_id", "items", *keep, F.explode("items").alias("item"))
    holds = F.forall("antecedent", lambda x: F.array_contains(F.col("items"), x))
    lacks = ~F.array_contains(F.col("items"), F.col("consequent"))
    sent = anchored.select("rule_id", "antecedent", "consequent", "confidence", "item")
    parts = [
        exploded.join(F.broadcast(chunk), "item")
        .where(holds & lacks)
        .select("basket_id", *keep, "rule_id", "consequent", "confidence")
        for chunk in chunks(sent, "rule_id", n_rules, limit)
    ]
    return reduce(DataFrame.unionByName, parts)


def recommend(
    baskets: DataFrame,
    rules: DataFrame,
    n_rules: int,
    top: int = 3,
    item_support: DataFrame | None = None,
    n_items: int = 0,
) -> DataFrame:
    """Up to ``top`` items per basket that firing rules point to.

    An item's score is the best confidence among its firing rules; items are
    ranked by score, then by smaller id.  Scoring and ranking stay inside the
    basket partitioning.
    """
    fired = fired_rules(baskets, anchor_rules(rules, item_support, n_items), n_rules)
    scored = fired.groupBy("basket_id", "consequent").agg(F.max("confidence").alias("score"))
    order = Window.partitionBy("basket_id").orderBy(F.col("score").desc(), F.col("consequent").asc())
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("basket_id").alias("viewer_id"),
        F.col("consequent").alias("title_id"),
        "score",
        F.col("rank").cast("int"),
    )


def rule_hits(
    train_baskets: DataFrame,
    holdout_tx: DataFrame,
    rules: DataFrame,
    n_rules: int,
    item_support: DataFrame | None = None,
    n_items: int = 0,
) -> DataFrame:
    """Per rule: baskets with holdout rows it fires for, and how many of them ask for the consequent.

    Each basket carries the items it asks for, so rules fire once for both counts.
    """
    anchored = anchor_rules(rules, item_support, n_items)
    asked = holdout_tx.groupBy("basket_id").agg(F.collect_set("item").alias("asked"))
    fired = fired_rules(train_baskets.join(asked, "basket_id"), anchored, n_rules, keep=["asked"])
    is_hit = F.array_contains("asked", F.col("consequent"))
    counts = fired.groupBy("rule_id").agg(F.count(F.lit(1)).alias("n_fired"), F.count_if(is_hit).alias("n_hit"))
    out = anchored.join(counts, "rule_id", "left")
    n_f = F.coalesce(F.col("n_fired"), F.lit(0)).cast("bigint")
    n_h = F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint")
    return out.select(
        "antecedent",
        "consequent",
        "confidence",
        n_f.alias("n_fired"),
        n_h.alias("n_hit"),
        F.when(n_f > 0, n_h.cast("double") / n_f.cast("double")).alias("hit_rate"),
    )


def name_rules(rules: DataFrame, titles: DataFrame) -> DataFrame:
    """Rules with the catalog name of each antecedent item (same order) and of the consequent."""
    catalog = materialize(titles.select(F.col("title_id").alias("_id"), F.col("name")))
    n_catalog = catalog.count()
    names = broadcast_if_small(catalog, n_catalog)
    ants = rules.select("antecedent", "consequent", F.posexplode("antecedent").alias("_pos", "_id"))
    named = ants.join(names, "_id", "left").groupBy("antecedent", "consequent").agg(
        F.sort_array(F.collect_list(F.struct("_pos", "name"))).alias("_names")
    )
    with_names = rules.join(named, ["antecedent", "consequent"]).join(
        names.select(F.col("_id").alias("consequent"), F.col("name").alias("consequent_name")), "consequent", "left"
    )
    return with_names.select(
        "antecedent",
        "consequent",
        F.transform("_names", lambda x: x.getField("name")).alias("antecedent_names"),
        "consequent_name",
        "confidence",
    )
