"""Column helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.operators.sizing import broadcast_if_small
from cobasket.session import run_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression named inside a lambda is evaluated for every element; a
    lambda variable is not, so expensive arrays are passed through one.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def split_words(text: Column, separators: str = BLANKS) -> Column:
    """The non-empty pieces between separators; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts the lineage: a lost executor costs no more than its running tasks.
    """
    path = f"{run_folder(df.sparkSession, name)}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: every row of ``docs`` whole, under a number of its own.

    Written once, so that the numbers stay when ``docs`` is read again.  What is
    matched by them needs no ids: null and repeated ones do no harm.
    """
    return saved(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of :func:`numbered` rows except those whose ``row`` is in ``dropped``.

    ``dropped`` is written and counted first: while it is small enough to be sent
    to every task, no text is shuffled.
    """
    dropped = saved(dropped.select("row"), "dropped-rows")
    return rows.join(broadcast_if_small(dropped, dropped.count()), "row", "left_anti").select("doc.*")
