"""Personal data in text: strict patterns, and boosted trees for what they miss.

Strict patterns with their checks (address parts, card checksums, digit counts)
give spans that always stand.  Broad generators then propose everything that
may be private - number groups, long tokens, written-out addresses - and
boosted trees judge each proposal by its format and by the words before it.
Calibrated scores above a threshold add spans where they touch no other.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.llm.boosting import CalibratedTrees, fit_calibrated_trees
from cobasket.llm.expressions import numbered, saved
from cobasket.operators.sizing import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

NUMBER = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}")
GROUP = re.compile(r"[0-9]+")
TOKEN = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_-][A-Za-z0-9_+/-]{19,}={0,2}")
WRITTEN_ADDRESS = re.compile(r"\b\w{1,64}(?:\(at\)|\[at\]| at )\w{1,64}(?:\(dot\)|\[dot\]| dot )\w{2,24}\b")
PHONE_FORM = re.compile(r"[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}")
CARD_FORM = re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}([ -]?)[0-9]{6}\2[0-9]{5}")
CONTEXT = 24  # characters before a proposal
REACHED_BY = re.compile(r"(?i)phone|tel\b|tel[.:]|call|mobile|fax|mail|contact")
SECRET = re.compile(r"(?i)token|key|secret|passw|auth|bearer|api|credential|ssn|iban|account|passport")
THRESHOLD = 0.8
EXAMPLES = 6_000
SPAN = "struct<kind:string,start:int,end:int>"


class Span(NamedTuple):
    """Positions are code points, ``end`` exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of every kind, leftmost first and without overlap within a kind."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append(Span("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or "0") <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(Span("card", *m.span()))
    if "+" in text:
        spans += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def numbers_within(text: str, start: int, end: int) -> list[Span]:
    """Cards and phone numbers inside a longer run of digit groups: neighbouring groups that have their form."""
    groups = [m.span() for m in GROUP.finditer(text, start, end)]
    found = []
    for i, (first, _) in enumerate(groups):
        n_digits = 0
        for a, last in groups[i : i + 19]:
            n_digits += last - a
            if n_digits > 19:
                break
            own = text[first:last]
            if n_digits >= 13 and passes_luhn(_digits(own)) or PHONE_FORM.fullmatch(own):
                found.append(Span("number", first, last))
    return found


def proposals(text: str) -> list[Span]:
    """Everything that may be private; spans may overlap."""
    found = []
    for m in NUMBER.finditer(text):
        found.append(Span("number", *m.span()))
        if m.end() - m.start() > 19:
            found += [s for s in numbers_within(text, *m.span()) if s != found[-1]]
    found += [Span("token", *m.span()) for m in TOKEN.finditer(text) if any("0" <= c <= "9" for c in m[0])]
    if "dot" in text:
        found += [Span("address", *m.span()) for m in WRITTEN_ADDRESS.finditer(text)]
    return found


def untouched(spans: Iterable[Span], taken: list[Span]) -> list[Span]:
    """The spans that overlap none of ``taken``."""
    taken = sorted(taken, key=lambda t: t.start)
    starts, reach = [t.start for t in taken], list(accumulate((t.end for t in taken), max))
    before = ((s, bisect_left(starts, s.end)) for s in spans)
    return [s for s, n in before if n == 0 or reach[n - 1] <= s.start]


def without_overlap(ranked: Iterable[Span]) -> list[Span]:
    """Spans in order of place, of which each overlaps none that is ranked before it."""
    starts: list[int] = []
    chosen: list[Span] = []
    for s in ranked:
        i = bisect_right(starts, s.start)
        if (i == 0 or chosen[i - 1].end <= s.start) and (i == len(chosen) or s.end <= chosen[i].start):
            starts.insert(i, s.start)
            chosen.insert(i, s)
    return chosen


def format_features(text: str, span: Span) -> list[float]:
    """Format of a proposal and the words before it."""
    own = text[span.start : span.end]
    before = text[max(0, span.start - CONTEXT) : span.start]
    digits, n = _digits(own), len(own)
    shares = [c / n for c in Counter(own).values()]
    return [
        float(span.kind == "token"),
        float(span.kind == "address"),
        float(min(n, 200)),
        float(min(len(digits), 200)),
        len(digits) / n,
        float(sum(not c.isalnum() for c in own)),
        -sum(s * math.log2(s) for s in shares),
        float(13 <= len(digits) <= 19 and passes_luhn(digits)),
        float(bool(CARD_FORM.fullmatch(own))),
        float(bool(PHONE_FORM.fullmatch(own))),
        own.count("/") / n,
        float(bool(REACHED_BY.search(before))),
        float(bool(SECRET.search(before))),
        float(before[-1:] in "\"'=:") if before else 0.0,
        float(before[-1:] in "$€£#") if before else 0.0,
    ]


def _examples(n: int = EXAMPLES, seed: int = 11) -> list[tuple[list[float], int, int]]:
    """Made-up labelled proposals to learn from: ``features, label, fold``."""
    r = random.Random(seed)
    number = lambda k: "".join(r.choices("0123456789", k=k))
    hexed = lambda k: "".join(r.choices("0123456789abcdef", k=k))
    mixed = lambda k: "".join(r.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnpqrstuvwxyz0123456789", k=k))
    based = lambda k: mixed(k // 3) + r.choice("+/") + mixed(k // 3) + r.choice("+/") + mixed(k // 3) + r.choice(["", "=", "=="])
    word = lambda: "".join(r.choices("aeinorstlumd", k=r.randint(3, 9)))

    def card() -> str:
        """Sixteen digits in fours with a right check digit."""
        digits = r.choice("3456") + number(14)
        digits = next(digits + d for d in "0123456789" if passes_luhn(_digits(digits + d)))
        return r.choice([" ", "-", ""]).join(digits[i : i + 4] for i in range(0, 16, 4))

    private = [
        lambda: (word(), card()),
        lambda: (r.choice(["card", "pay with", word()]), card()),
        lambda: (word(), f"{number(3)}-{number(3)}-{number(4)}"),
        lambda: (r.choice(["secret = \"", "key: ", "password=", "aws_secret_access_key = "]), based(r.choice([28, 40, 64]))),
        lambda: (r.choice(["call", "phone", "tel", "mobile:", "fax"]), f"({number(3)}) {number(3)}-{number(4)}"),
        lambda: (r.choice(["call", "phone:", "tel.", "contact"]), f"{number(3)}-{number(3)}-{number(4)}"),
        lambda: (r.choice(["ssn", "SSN:", "account", "passport"]), f"{number(3)}-{number(2)}-{number(4)}"),
        lambda: (r.choice(['token = "', "api_key=", "secret: ", "Bearer ", 'password = "']), hexed(r.choice([32, 40, 64]))),
        lambda: (r.choice(["api key ", "auth token: ", 'secret = "']), mixed(r.randint(20, 48))),
        lambda: (r.choice(["mail", "contact", word()]), f"{word()}(at){word()}(dot)com"),
        lambda: (r.choice(["mail", "contact"]), f"{word()} at {word()} dot org"),
    ]
    public = [
        lambda: (word(), f"20{number(2)}-0{r.randint(1, 9)}-{r.randint(10, 28)} {number(2)}"),
        lambda: (r.choice(["order", "page", "id", "no."]), number(r.randint(7, 16))),
        lambda: (r.choice(["$", "€", "total $"]), number(r.randint(7, 10))),
        lambda: (r.choice(["version", "release", word()]), f"{number(1)}.{number(2)}.{number(4)}"),
        lambda: (r.choice(["commit", "digest", word()]), hexed(r.choice([32, 40, 64]))),
        lambda: (word(), f"{word()}-{word()}-{word()}-{word()}-{number(1)}"),
        lambda: (word(), f"{word()} at {word()} dot {word()}"),
        lambda: (word(), f"{number(3)} {number(3)} {number(3)}"),
        lambda: (r.choice(["see", "www.example.com/", word()]), f"{word()}/{word()}/{word()}/{number(4)}/{word()}"),
        lambda: (word(), " ".join(number(r.randint(1, 4)) for _ in range(r.randint(4, 9)))),
    ]
    rows = []
    while len(rows) < n:
        label = r.randint(0, 1)
        lead, own = r.choice(private if label else public)()
        text = f"{word()} {word()} {lead}{'' if lead[-1] in '\"$€= ' else ' '}"
        for span in proposals(text + own):
            if span.start >= len(text) - 1:
                rows.append((format_features(text + own, span), label, r.randint(0, 3)))
    return rows


def fit_span_model(spark: SparkSession) -> CalibratedTrees:
    rows = spark.createDataFrame(_examples(), "features array<double>, label int, fold int")
    return fit_calibrated_trees(rows, n_trees=10, depth=4)


def find_spans(docs: DataFrame, model: CalibratedTrees, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, strict, added`` for every row of ``docs``: arrays of spans.

    ``added`` spans touch no strict span and not each other; of overlapping
    ones the better scored stays.  A null or empty text has none.  Rows with a
    null or repeated ``doc_id`` are searched one by one.
    """
    kind = dict(docs.dtypes)["doc_id"]

    span = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    spans = pa.list_(pa.struct(span))
    described = pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64()))]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strict, proposed = [], []
            for text in batch["text"].to_pylist():
                own = strict_spans(text or "")
                free = untouched(proposals(text or ""), own)
                strict.append([s._asdict() for s in own])
                proposed.append([p._asdict() | {"features": format_features(text, p)} for p in free])
            found = [batch["row"], batch["doc_id"], pa.array(strict, spans), pa.array(proposed, described)]
            yield pa.RecordBatch.from_arrays(found, ["row", "doc_id", "strict", "proposed"])

    wide = SPAN.replace("end:int", "end:int,features:array<double>")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = saved(
        rows.mapInArrow(searched, f"row long, doc_id {kind}, strict array<{SPAN}>, proposed array<{wide}>"), "proposed-spans"
    )
    scored = model.score(found.select("row", F.explode("proposed").alias("p")).select("row", "p.*"))

    best_first = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("rank"), "start", "end", "kind")))

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = ([Span(r["kind"], r["start"], r["end"]) for r in row] for row in batch["ranked"].to_pylist())
            added = [[s._asdict() for s in without_overlap(row)] for row in ranked]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(added, spans)], ["row", "added"])

    added = (
        scored.where(F.col("score") >= threshold)
        .groupBy("row")
        .agg(best_first.alias("ranked"))
        .mapInArrow(chosen, f"row long, added array<{SPAN}>")
    )
    return found.select("row", "doc_id", "strict").join(added, "row", "left").select(
        "doc_id", "strict", F.coalesce("added", F.array().cast(f"array<{SPAN}>")).alias("added")
    )


def mark_spans(text: str, spans: Iterable[Span]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one mark."""
    pieces, at = [], 0
    for s in sorted(spans, key=lambda s: (s.start, -s.end)):
        if s.start >= at:
            pieces += [text[at : s.start], f"[{s.kind.upper()}]"]
        at = max(at, s.end)
    return "".join([*pieces, text[at:]])


def redact(docs: DataFrame, model: CalibratedTrees, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with every span of :func:`find_spans` replaced by its kind, such as ``[EMAIL]``.

    ``n_chars``, where it exists, follows the new text.  Every row is treated by
    itself, whatever its ``doc_id``.
    """
    rows = numbered(docs)
    spans = find_spans(rows.select(F.col("row").alias("doc_id"), "doc.text"), model, threshold)
    private = saved(
        spans.select(F.col("doc_id").alias("row"), F.concat("strict", "added").alias("spans")).where(F.size("spans") > 0),
        "private-spans",
    )

    @F.pandas_udf("string")
    def marked(text: pd.Series, kinds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(text, kinds, starts, ends)
        return pd.Series([None if k is None else mark_spans(t, map(Span, k, s, e)) for t, k, s, e in rows], dtype=object)

    found = F.col("spans").isNotNull()
    # Texts without spans stay where they are; only the others are sent to be marked.
    new_text = marked(F.when(found, F.col("doc.text")), *[F.col(f"spans.{part}") for part in Span._fields])
    out = rows.join(broadcast_if_small(private, private.count()), "row", "left").withColumn("new_text", new_text)
    doc = F.col("doc").withField("text", F.coalesce("new_text", "doc.text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(found, F.length("new_text")).otherwise(F.col("doc.n_chars"))
        doc = doc.withField("n_chars", n_chars.cast(dict(docs.dtypes)["n_chars"]))
    return out.select(doc.alias("doc")).select("doc.*")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
