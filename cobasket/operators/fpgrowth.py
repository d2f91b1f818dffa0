"""Frequent itemsets with MLlib's parallel FP-growth, under the strict cutoff.

FP-growth keeps a set when ``freq >= ceil(minSupport * rows)``, an inclusive
test over the rows it is given.  The strict test ``count / N > s`` is met
first by the smallest integer ``c`` with ``c / N > s``; passing ``minSupport
= (c - 0.5) / rows`` makes FP-growth's own threshold exactly ``c``.  Supports
are then computed here as ``freq / N``, so baskets without frequent items
may be left out of its input.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_passing_count(n_baskets: int, min_support: float) -> int:
    """The smallest count ``c`` with ``c / N > min_support`` in double precision."""
    c = max(0, math.floor(min_support * n_baskets))
    while c / n_baskets <= min_support:
        c += 1
    while c > 0 and (c - 1) / n_baskets > min_support:
        c -= 1
    return c


def fpgrowth_itemsets(
    baskets: DataFrame, n_baskets: int, min_support: float, num_partitions: int | None = None
) -> DataFrame:
    """``(itemset, k, support_count, support)`` of ``baskets(items)`` with distinct items.

    Every basket counted in ``n_baskets`` may appear at most once; baskets left
    out must hold no frequent item.
    """
    spark = baskets.sparkSession
    item_type = baskets.schema["items"].dataType.elementType
    schema = T.StructType(
        [
            T.StructField("itemset", T.ArrayType(item_type, False), False),
            T.StructField("k", T.IntegerType(), False),
            T.StructField("support_count", T.LongType(), False),
            T.StructField("support", T.DoubleType(), False),
        ]
    )
    rows = baskets.count()
    if n_baskets == 0 or rows == 0:
        return spark.createDataFrame([], schema)
    threshold = first_passing_count(n_baskets, min_support)
    if threshold > rows:
        return spark.createDataFrame([], schema)
    fp = FPGrowth(itemsCol="items", minSupport=(threshold - 0.5) / rows, minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select("items"))
    freq = model.freqItemsets
    return freq.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("k"),
        F.col("freq").cast("bigint").alias("support_count"),
        (F.col("freq").cast("double") / F.lit(float(n_baskets))).alias("support"),
    )
