"""Market-basket mining on Spark.

Finds every set of items that occurs together in more than a chosen share of
baskets (frequent itemsets), derives one-consequent association rules with
their confidence, and reads and writes the text formats such runs exchange:
rating block files, the raw ratings download, basket lines, itemset lines and
rule lines.  Every step is a DataFrame-to-DataFrame function built on Spark SQL
built-ins, so Catalyst plans it and the work is spread over the cluster.
"""

from cobasket.operators.mining import MiningResult, mine_itemsets
from cobasket.operators.rules import association_rules

__all__ = ["MiningResult", "mine_itemsets", "association_rules"]
