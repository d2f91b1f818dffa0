"""Quality rules: plain limits, then robust outlier detection per language and source.

Every document is reduced to a few counts.  Documents that break a plain limit
are rejected at once.  The others are judged against their own language and
source: the counts are transformed to near-symmetric statistics, their centre
and covariance are estimated with the minimum covariance determinant (the half
of the group that lies closest together, found by concentration steps from two
starts until nothing changes), and documents at a large Mahalanobis distance are rejected.  A small
group says little about what is usual, so its estimates are drawn towards those
of its language, and these towards those of all documents.  Only built-in column
functions are used; group estimates are ordinary aggregates, so a large group
costs no single task more than its partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.expressions import bind, numbered, saved, split_words, without
from cobasket.operators.sizing import broadcast_if_small

SYMBOLS = "#*$%&|<>"
WINDOW = 8
GROUP = ("lang", "source")
STATISTICS = ("length", "word_length", "symbols", "repeats")
# Each statistic's variance counts as at least this, so that a group in which a
# statistic hardly varies does not reject everything that differs a little.
VARIANCE_FLOOR = {"length": 0.25, "word_length": 0.01, "symbols": 0.04, "repeats": 0.01}
STEPS = 8  # at most; most groups settle after a few
SETTLED = 1e-3  # change of a group's log determinant that no longer counts
PRIOR_ROWS = 20  # what is usual in the wider group counts as much as so many rows
MAX_DISTANCE = 7.5


def _window_starts(words: Column) -> Column:
    """Positions of ``WINDOW``-word windows that occur twice or more, in order."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        )

    def repeated(keys: Column) -> Column:
        placed = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))

        def with_twin(s: Column) -> Column:
            twin = F.transform(
                s,
                lambda x, j: F.when(
                    (x["k"] == F.get(s, j - 1)["k"]) | (x["k"] == F.get(s, j + 1)["k"]), x["i"]
                ),
            )
            return F.sort_array(F.array_compact(twin))

        return F.when(F.size(F.array_distinct(keys)) < F.size(keys), bind(placed, with_twin))

    return F.when(F.size(words) >= WINDOW, bind(bind(hashed, windows), repeated))


def _covered(starts: Column) -> Column:
    """Words inside the windows at ``starts``, each counted once."""

    def add(seen: Column, i: Column) -> Column:
        return F.struct(
            (seen["n"] + i + WINDOW - F.greatest(i, seen["reach"])).alias("n"), (i + WINDOW).alias("reach")
        )

    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), add)["n"]


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text but with the counts the rules use.

    ``n_words``; ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in eight-word windows found twice or more).  All
    are zero for a null or empty text.
    """

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.coalesce(_covered(_window_starts(words)), F.lit(0)).alias("n_repeat_words"),
        )

    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_dup_lines = bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    n_symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    counts = docs.select(
        *[c for c in docs.columns if c != "text"],
        bind(split_words(F.col("text")), of_words).alias("w"),
        n_symbols.cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
    )
    longs = [F.col(f"w.{c}").cast("long").alias(c) for c in ("n_words", "word_chars", "n_repeat_words")]
    return counts.select("*", *longs).drop("w")


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Fewer than 20 words, or more than 30 in 100 inside repeated windows."""
    return (n_words < 20) | (n_repeat_words * 100 > n_words * 30)


def with_statistics(counts: DataFrame) -> DataFrame:
    """The counts as near-symmetric numbers, none of which depends on text length but ``length``."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return counts.withColumns(
        {
            "length": F.log1p("n_words"),
            "word_length": F.log1p(F.col("word_chars") / n),
            "symbols": F.log1p(F.col("n_symbols") * 10 / n),
            "repeats": F.sqrt(F.col("n_repeat_words") / n),
        }
    )


def _cells(names: list[str]) -> list[tuple[str, str]]:
    """The lower triangle of a matrix over ``names``, row by row."""
    return [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def _factored(moments: DataFrame, names: list[str], floors: dict[str, float]) -> DataFrame:
    """``moments`` with the Cholesky factor ``l_`` of the covariance in place of the covariance ``c_``."""
    out = moments
    for a, b in _cells(names):
        rest = F.col(f"c_{a}_{b}")
        for c in names[: names.index(b)]:
            rest = rest - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}")
        # On the diagonal what other statistics leave unexplained keeps its floor.
        cell = F.sqrt(F.greatest(rest, F.lit(floors[a]))) if a == b else rest / F.col(f"l_{b}_{b}")
        out = out.withColumn(f"l_{a}_{b}", cell)
    return out.drop(*[f"c_{a}_{b}" for a, b in _cells(names)])


def _estimate(rows: DataFrame, keys: list[str], names: list[str], floors: dict[str, float]) -> DataFrame:
    """Per group: row count, means and the Cholesky factor of the covariance, as columns."""
    sums = [F.count(F.lit(1)).alias("rows")]
    sums += [F.avg(a).alias(f"m_{a}") for a in names]
    sums += [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in _cells(names)]
    return _factored(rows.groupBy(*keys).agg(*sums), names, floors)


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance by forward substitution."""
    solved: dict[str, Column] = {}
    total = F.lit(0.0)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest = rest - F.col(f"l_{a}_{b}") * solved[b]
        solved[a] = rest / F.col(f"l_{a}_{a}")
        total = total + solved[a] * solved[a]
    return total


def _robust_moments(rows: DataFrame, groups: list[str], floors: dict[str, float], steps: int) -> tuple[DataFrame, int]:
    """Per group: ``rows`` in the half that lies closest together, its means ``m_`` and the covariance ``c_`` of the whole.

    Also returns the number of groups.
    """
    names = list(floors)
    medians = [F.percentile_approx(a, 0.5, 1000).alias(f"m_{a}") for a in names]
    quartiles = [F.percentile_approx(a, [0.25, 0.75], 1000).alias(f"q_{a}") for a in names]
    medians = saved(rows.groupBy(*groups).agg(*medians, *quartiles), "medians")
    n_groups = medians.count()

    def per_group(table: DataFrame) -> DataFrame:
        return broadcast_if_small(table, n_groups)

    # Two first halves lie closest to the medians: one in fixed units, the other in units of the group's own quartiles.
    def start(units: dict[str, Column]) -> Column:
        return sum((F.pow((F.col(a) - F.col(f"m_{a}")), 2) / units[a] for a in names), F.lit(0.0))

    own = {a: F.greatest(F.pow(F.col(f"q_{a}")[1] - F.col(f"q_{a}")[0], 2), F.lit(floors[a])) for a in names}
    starts = [start({a: F.lit(floors[a]) for a in names}), start(own)]
    begun = F.explode(F.array(*[F.struct(F.lit(i).alias("start"), d2.alias("d2")) for i, d2 in enumerate(starts)]))
    near = rows.join(per_group(medians), groups).select(*groups, *names, begun.alias("s")).select(*groups, *names, "s.*")
    keys, before = [*groups, "start"], math.inf
    for _ in range(steps):
        half = near.groupBy(*keys).agg(F.percentile_approx("d2", 0.5, 1000).alias("half"))
        closest = near.join(per_group(half), keys).where("d2 <= half")
        size = 2 * sum((F.log(F.col(f"l_{a}_{a}")) for a in names), F.lit(0.0))
        model = saved(_estimate(closest, keys, names, floors).withColumn("log_determinant", size), "covariance-step")
        total = model.agg(F.sum("log_determinant")).first()[0] or 0.0
        if before - total < SETTLED * n_groups:
            break
        before = total
        near = rows.join(per_group(model), groups).select(*keys, *names, _distance(names).alias("d2"))
    # Of each group's halves the one with the smallest determinant counts.
    best = F.min_by(F.struct(*[c for c in model.columns if c not in groups]), F.struct("log_determinant", "start")).alias("best")
    model = saved(model.groupBy(*groups).agg(best).select(*groups, "best.*").drop("start", "log_determinant"), "least-determinant")
    near = rows.join(per_group(model), groups).select(*groups, *names, _distance(names).alias("d2"))
    # The half's covariance is too small for the whole: scale by the median distance.
    scale = near.groupBy(*groups).agg(F.percentile_approx("d2", 0.5, 1000).alias("half"))
    median_of_normal = len(names) * (1 - 2 / (9 * len(names))) ** 3
    spread = F.greatest(F.col("half") / median_of_normal, F.lit(1.0))
    covariance = [
        (spread * sum((F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}") for c in names[: names.index(b) + 1]), F.lit(0.0))).alias(f"c_{a}_{b}")
        for a, b in _cells(names)
    ]
    moments = model.join(per_group(scale), groups).select(*groups, "rows", *[f"m_{a}" for a in names], *covariance)
    return saved(moments, "moments"), n_groups


def robust_distances(
    rows: DataFrame,
    keys: tuple[str, ...] = GROUP,
    floors: dict[str, float] = VARIANCE_FLOOR,
    steps: int = STEPS,
    prior_rows: int = PRIOR_ROWS,
) -> DataFrame:
    """``rows`` with ``distance``, the robust Mahalanobis distance within the row's group.

    ``rows`` has a numeric column for each key of ``floors``.  Null keys form a
    group of their own.  Centre and covariance of a group are averaged with
    those of the group that the keys without the last one make, which count as
    ``prior_rows`` rows; the widest group is the whole table.
    """
    names = list(floors)
    groups = [f"group_{k}" for k in keys]
    rows = rows.withColumns({g: F.coalesce(F.col(k).cast("string"), F.lit("\0")) for g, k in zip(groups, keys)})
    # Each row counts in its own group and in every wider one; ``depth`` is the number of keys that a group has.
    levels = [
        F.struct(F.lit(n).alias("depth"), *[(F.col(g) if i < n else F.lit("")).alias(g) for i, g in enumerate(groups)])
        for n in range(len(groups) + 1)
    ]
    narrow = saved(rows.select(F.explode(F.array(*levels)).alias("g"), *names).select("g.*", *names), "statistics")
    found, n_groups = _robust_moments(narrow, ["depth", *groups], floors, steps)
    moments = [f"m_{a}" for a in names] + [f"c_{a}_{b}" for a, b in _cells(names)]
    wider = found.where("depth = 0").select(*moments)
    for n in range(1, len(groups) + 1):
        own = found.where(F.col("depth") == n).select(*groups[:n], "rows", *moments)
        prior = broadcast_if_small(wider.select(*groups[: n - 1], *[F.col(c).alias(f"wider_{c}") for c in moments]), n_groups)
        share = F.col("rows") / (F.col("rows") + prior_rows)
        drawn = [(share * F.col(c) + (1 - share) * F.col(f"wider_{c}")).alias(c) for c in moments]
        both = own.join(prior, groups[: n - 1]) if n > 1 else own.crossJoin(prior)
        wider = saved(both.select(*groups[:n], *drawn), "drawn-moments")
    model = saved(_factored(wider, names, floors), "covariance")
    distance = F.sqrt(_distance(names))
    return (
        rows.join(broadcast_if_small(model, n_groups), groups)
        .withColumn("distance", distance)
        .drop(*model.columns)
    )


def judge_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Counts, ``distance``, ``base_failed`` and ``kept`` for every row of ``docs``.

    A null or empty text has no words and fails the plain limits.  Repeated
    rows are judged alike and all returned.
    """
    rows = saved(
        text_counts(docs.select("doc_id", "text", *GROUP)).withColumn(
            "base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))
        ),
        "text-counts",
    )
    passed = robust_distances(with_statistics(rows.where(~F.col("base_failed"))))
    within = F.col("distance") <= max_distance
    out = ["doc_id", *GROUP, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return passed.select(*out, "distance", within.alias("kept")).unionByName(
        rows.where("base_failed").select(*out, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    )


def keep_good_documents(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the rows that :func:`judge_documents` rejects, columns unchanged.

    Each row is judged by itself, whatever its ``doc_id``.
    """
    rows = numbered(docs)
    judged = judge_documents(rows.select(F.col("row").alias("doc_id"), "doc.text", *[f"doc.{k}" for k in GROUP]), max_distance)
    return without(rows, judged.where(~F.col("kept")).withColumnRenamed("doc_id", "row"))
