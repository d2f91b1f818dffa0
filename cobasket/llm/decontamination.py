"""Benchmark passages in training text.

Every run of ``window`` consecutive benchmark words that occurs in a document
is found, whatever its position.  Documents are not compared window by window:
a run of 13 words always contains a block of 7 words that starts at a multiple
of 7 in the document, so only every seventh block is hashed and looked up in
the broadcast set of benchmark blocks.  Documents with a match are read again,
and each match is verified word by word and widened to the full run.  All steps
are built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.expressions import ascii_lower, bind, numbered, saved, split_words, without
from cobasket.operators.sizing import broadcast_if_small

# Words are runs of digits, letters and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13


def _block_words(width: Column) -> Column:
    """Words of a block: any window of ``width`` words holds a whole one."""
    return F.shiftright(width + 1, 1)


def _key(words: Column, width: Column, start: Column) -> Column:
    return F.xxhash64(width, F.lower(F.array_join(F.slice(words, start + 1, _block_words(width)), " ")))


def _starts(words: Column, width: Column, step: Column) -> Column:
    """Where blocks begin; empty if ``words`` is shorter than one."""
    size = _block_words(width)
    return F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size, step)).otherwise(
        F.array().cast("array<int>")
    )


def _blocks(words: Column, width: Column, step: Column) -> Column:
    """Hashed blocks of ``words`` with up to ``width`` minus a block of words on either side."""
    size = _block_words(width)
    reach = width - size

    def block(start: Column) -> Column:
        left = F.least(start, reach)
        return F.struct(
            start.alias("start"),
            left.alias("left"),
            F.slice(words, start - left + 1, left + size + reach).alias("around"),
            _key(words, width, start).alias("key"),
        )

    return F.transform(_starts(words, width, step), block)


def _item_blocks(benchmark: DataFrame, window: int) -> DataFrame:
    """One row per benchmark item and block start, with the item's window width."""
    words = F.transform(split_words(F.col("text"), SEPARATORS), ascii_lower)
    return (
        benchmark.select("item_id", words.alias("words"))
        .withColumn("width", F.least(F.size("words"), F.lit(window)))
        .where(F.col("width") > 0)
        .select("item_id", "width", F.explode(bind(F.col("words"), lambda w: _blocks(w, F.col("width"), F.lit(1)))).alias("b"))
        .select("item_id", "width", "b.key", F.col("b.left").alias("item_left"), F.col("b.around").alias("item_around"))
        # An item that repeats itself has few different blocks; each is compared once.
        .distinct()
    )


def _equal_words(size: int, reach: int, before: bool) -> Column:
    """How many words next to the block are equal, up to ``reach``."""

    def step(found: Column, i: Column) -> Column:
        away = -i if before else i + (size - 1)
        same = F.get("around", F.col("left") + away) == F.get("item_around", F.col("item_left") + away)
        return F.when((found == i - 1) & same, i).otherwise(found)

    return F.aggregate(F.sequence(F.lit(1), F.lit(reach)), F.lit(0), step) if reach else F.lit(0)


def _counted(docs: DataFrame, item_blocks: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``row, doc_id, n_words, matched`` from one pass; ``matched`` if any block is a benchmark block."""

    def looked_up(words: Column) -> Column:
        whole = F.struct(F.size(words).alias("n_words"), F.lit(None).cast("long").alias("key"))
        keys = [
            F.transform(
                _starts(words, F.lit(width), _block_words(F.lit(width))),
                lambda start: F.struct(F.lit(0).alias("n_words"), _key(words, F.lit(width), start).alias("key")),
            )
            for width in sizes
        ]
        return F.concat(F.array(whole), *keys)

    known = item_blocks.select("key", F.lit(1).alias("found")).distinct()
    return (
        docs.select("row", "doc_id", F.explode(bind(split_words(F.col("text"), SEPARATORS), looked_up)).alias("b"))
        .select("row", "doc_id", "b.*")
        .join(broadcast_if_small(known, sum(sizes.values())), "key", "left")
        .groupBy("row", "doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.count("found").alias("matched"))
    )


def _hits(docs: DataFrame, item_blocks: DataFrame, width: int, rows: int) -> DataFrame:
    """Verified ranges for the benchmark windows of one width."""
    size = (width + 1) // 2
    reach = width - size
    blocks = bind(
        split_words(F.col("text"), SEPARATORS), lambda words: _blocks(words, F.lit(width), F.lit(size))
    )
    items = broadcast_if_small(item_blocks.where(F.col("width") == width).drop("width"), rows)
    block_equal = F.slice("around", F.col("left") + 1, size) == F.slice("item_around", F.col("item_left") + 1, size)
    return (
        docs.select("row", F.explode(blocks).alias("b"))
        .select("row", "b.*")
        .join(items, "key")
        .withColumn("around", F.transform("around", ascii_lower))
        .where(block_equal)
        .withColumn("before", _equal_words(size, reach, True))
        .withColumn("after", _equal_words(size, reach, False))
        .where(F.col("before") + F.col("after") >= reach)
        .select(
            "row",
            "item_id",
            (F.col("start") - F.col("before")).alias("start"),
            (F.col("start") + size + F.col("after")).alias("end"),
        )
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """What of each document the benchmark covers.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any benchmark window), ``ranges`` (word positions of the covered
    runs, end exclusive; they may overlap), ``items`` (sorted ids, as strings,
    of the items with such windows) and ``contaminated`` (at least one word in
    ``share`` is hit).  An item shorter than ``window`` words is one window.
    A null or empty text has no words and is clean; items without words match
    nothing.  Rows with a null or repeated ``doc_id`` are judged one by one.
    """
    return _covered_rows(numbered(docs.select("doc_id", "text")), benchmark, window, share).drop("row")


def _covered_rows(rows: DataFrame, benchmark: DataFrame, window: int, share: int) -> DataFrame:
    """:func:`contamination` of numbered rows, with their ``row``."""

    def covered(seen: Column, x: Column) -> Column:
        return F.struct(
            (seen["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], seen["reach"]))).alias("n"),
            F.greatest(seen["reach"], x["end"]).alias("reach"),
        )

    docs = rows.select("row", "doc.doc_id", "doc.text")
    item_blocks = _item_blocks(benchmark, window)
    # At most ``window`` widths; nearly always the full one only.
    sizes = {r["width"]: r["count"] for r in item_blocks.groupBy("width").count().collect()}
    counted = saved(_counted(docs, item_blocks, sizes), "benchmark-matches")
    matched = counted.where("matched > 0").select("row")
    suspects = docs.join(broadcast_if_small(matched, matched.count()), "row", "left_semi")
    found = docs.limit(0).select(
        "row", F.lit("").alias("item_id"), F.lit(0).alias("start"), F.lit(0).alias("end")
    )
    for width, rows in sizes.items():
        found = found.unionByName(_hits(suspects, item_blocks, width, rows))
    hits = found.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
    )
    n_hit = F.aggregate("ranges", F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), covered)["n"]
    return (
        counted.join(hits, "row", "left")
        .withColumn("n_hit", F.coalesce(n_hit, F.lit(0)).cast("long"))
        .select(
            "row",
            "doc_id",
            "n_words",
            "n_hit",
            F.coalesce("ranges", F.array().cast("array<struct<start:int,end:int>>")).alias("ranges"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))).alias("contaminated"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: int = 20) -> DataFrame:
    """``docs`` without the rows that :func:`contamination` marks, columns unchanged."""
    rows = numbered(docs)
    return without(rows, _covered_rows(rows, benchmark, window, share).where("contaminated"))
