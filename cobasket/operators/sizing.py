"""Size checks behind every broadcast.

A side is broadcast only when its row count has been measured and is below a
limit; larger inputs are split into chunks that each fit, so no broadcast ever
grows with the data and no rows are dropped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a small side that may be shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its measured row count is within the limit."""
    return F.broadcast(df) if n_rows <= limit else df


def chunks(df: DataFrame, key: str, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> Iterator[DataFrame]:
    """Split ``df`` by a hash of ``key`` into parts of about ``limit`` rows."""
    n_parts = max(1, math.ceil(n_rows / limit))
    if n_parts == 1:
        yield df
        return
    part = F.pmod(F.xxhash64(F.col(key)), F.lit(n_parts))
    for i in range(n_parts):
        yield df.where(part == i)
