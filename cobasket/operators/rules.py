"""Association rules with one consequent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.operators.sizing import broadcast_if_small


def rule_confidence(rules: DataFrame, itemsets: DataFrame, group_cols: Sequence[str] = (), n_itemsets: int | None = None) -> DataFrame:
    """Look up each antecedent's support and divide: ``support / antecedent support``.

    The ratio of the two double supports is kept on purpose; dividing the two
    counts differs in the last digits.  A rule whose antecedent is not among
    ``itemsets`` gives no row.
    """
    g = list(group_cols)
    ant = itemsets.select(*g, F.col("itemset").alias("antecedent"), F.col("support").alias("_ant_support"))
    if n_itemsets is not None:
        ant = broadcast_if_small(ant, n_itemsets)
    return rules.join(ant, [*g, "antecedent"]).select(
        *g,
        "antecedent",
        "consequent",
        "k",
        "support",
        (F.col("support") / F.col("_ant_support")).alias("confidence"),
    )


def association_rules(itemsets: DataFrame, group_cols: Sequence[str] = (), n_itemsets: int | None = None) -> DataFrame:
    """Every rule ``set minus one item -> that item`` of each set of two or more items.

    ``itemsets`` holds ``(group..., itemset, k, support)`` with sorted sets;
    the antecedent stays sorted.  No confidence cutoff, no lift.
    """
    g = list(group_cols)
    expanded = (
        itemsets.where(F.col("k") >= 2)
        .select(*g, "itemset", "k", "support", F.explode("itemset").alias("consequent"))
        .withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
    )
    return rule_confidence(expanded, itemsets, g, n_itemsets)
