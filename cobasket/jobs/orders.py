"""Jobs over the shared order tables: which part types or brands go together.

An order (or a customer) is a basket; the distinct part types or brands of
its line items are its items.  String items are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.jobs.tables import table
from cobasket.operators.mining import ITEMSET_COLUMNS
from cobasket.plans.pipeline import mine


def _order_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    parts = table(spark, data_dir, "part").select("p_partkey", "p_type", "p_brand")
    return items.join(parts, items.l_partkey == parts.p_partkey)


def _customer_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = table(spark, data_dir, "lineitem").select("l_orderkey", "l_partkey")
    orders = table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    return items.join(orders, items.l_orderkey == orders.o_orderkey)


def order_type_result(spark: SparkSession, data_dir: str, cutoff: float = 0.1):
    return mine(_order_parts(spark, data_dir), cutoff, basket_col="l_orderkey", item_col="p_type")


def order_part_type_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.1) -> DataFrame:
    """Frequent sets of part types ordered together."""
    return order_type_result(spark, data_dir, cutoff).itemsets.select(*ITEMSET_COLUMNS)


def order_part_type_rules(spark: SparkSession, data_dir: str, cutoff: float = 0.1) -> DataFrame:
    """Rules between part types ordered together."""
    return order_type_result(spark, data_dir, cutoff).rules()


def order_brand_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.003) -> DataFrame:
    """Frequent sets of brands ordered together, at a low cutoff."""
    return mine(_order_parts(spark, data_dir), cutoff, basket_col="l_orderkey", item_col="p_brand").itemsets.select(
        *ITEMSET_COLUMNS
    )


def customer_brand_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.6) -> DataFrame:
    """Frequent sets of brands bought by the same customer (dense baskets)."""
    rows = _customer_parts(spark, data_dir)
    parts = table(spark, data_dir, "part").select("p_partkey", "p_brand")
    rows = rows.join(parts, rows.l_partkey == parts.p_partkey)
    return mine(rows, cutoff, basket_col="o_custkey", item_col="p_brand").itemsets.select(*ITEMSET_COLUMNS)


def customer_part_itemsets(spark: SparkSession, data_dir: str, cutoff: float = 0.025) -> DataFrame:
    """Frequent sets of parts bought by the same customer (sparse baskets, many items)."""
    rows = _customer_parts(spark, data_dir)
    return mine(rows, cutoff, basket_col="o_custkey", item_col="l_partkey").itemsets.select(*ITEMSET_COLUMNS)
