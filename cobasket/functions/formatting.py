"""Column expressions that render the text formats of a mining run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(value: Column) -> Column:
    """A double as the shortest decimal text that reads back to the same value."""
    return value.cast("double").cast("string")


def items_text(items: Column, sep: str = ",") -> Column:
    """Items of a set joined by ``sep`` in the array's (ascending) order."""
    return F.array_join(F.transform(items, lambda x: x.cast("string")), sep)


def itemset_line(itemset: Column, support: Column) -> Column:
    """``t1,t2<TAB>support``, or just ``t1,t2`` for a candidate (null support)."""
    return F.when(support.isNull(), items_text(itemset)).otherwise(
        F.concat(items_text(itemset), F.lit("\t"), number_text(support))
    )


def rule_line(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """``[a, b] -> c<TAB>confidence``."""
    return F.concat(
        F.lit("["),
        items_text(antecedent, ", "),
        F.lit("] -> "),
        consequent.cast("string"),
        F.lit("\t"),
        number_text(confidence),
    )


def basket_line(basket_id: Column, items: Column) -> Column:
    """``basket<TAB>t1,t2,...``."""
    return F.concat(basket_id.cast("string"), F.lit("\t"), items_text(items))


def rating_line(viewer: Column, rating: Column, rated_on: Column) -> Column:
    """``viewer,rating,yyyy-MM-dd`` with an empty field where a value is null."""
    return F.concat_ws(
        ",",
        viewer.cast("string"),
        F.coalesce(rating.cast("string"), F.lit("")),
        F.coalesce(F.date_format(rated_on, "yyyy-MM-dd"), F.lit("")),
    )


def canonical_set(items: Column) -> Column:
    """An item list as a set: nulls dropped, repeats removed, ascending."""
    return F.array_sort(F.array_distinct(F.filter(items, lambda x: x.isNotNull())))
