"""Licences named or quoted in text, recognised by their sentences.

Text is compared word by word, so line breaks, comment signs and punctuation do
not matter.  There are three kinds of findings:

* long licences, whose published texts lie in ``license_texts``: a document
  holds one if it has at least half of its words, sentence by sentence in order;
* short licences: known sentences are looked up, and ordered rules say which
  sequences make up which licence, as two BSD licences share their sentences and
  differ by one more;
* notices such as "licensed under the ... licence": their clauses (a grant, a name,
  a version) are looked up like sentences, and rules read the licence off their order.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import product
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

# Name and wording of known sentences.  ``*`` stands for up to twelve words.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice * shall be included in all copies or "
    "substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and "
    "the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following "
    "acknowledgement this product includes software developed by *",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "bsd-other-names": "neither the name * nor the names of * contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "free-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications "
    "and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the "
    "software and accompanying documentation covered by this license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


class LicenseRule(NamedTuple):
    """A licence and the sentences that follow each other in it."""

    license: str
    sentences: tuple[str, ...]


# The first rule that fits at a place is taken, so longer ones come first.
BSD = ("bsd-grant", "bsd-source", "bsd-binary")
RULES = (
    LicenseRule("BSD-4-Clause", (*BSD, "bsd-advertising", "bsd-names")),
    LicenseRule("BSD-4-Clause", (*BSD, "bsd-advertising", "bsd-other-names")),
    LicenseRule("BSD-3-Clause", (*BSD, "bsd-names")),
    LicenseRule("BSD-3-Clause", (*BSD, "bsd-other-names")),
    LicenseRule("BSD-2-Clause", BSD),
    LicenseRule("MIT", ("mit-grant", "mit-condition")),
    LicenseRule("ISC", ("isc-grant",)),
    LicenseRule("ISC", ("isc-old-grant",)),
    LicenseRule("0BSD", ("free-grant",)),
    LicenseRule("Zlib", ("zlib-grant",)),
    LicenseRule("BSL-1.0", ("boost-grant",)),
    LicenseRule("Unlicense", ("unlicense",)),
)

# What a notice says, clause by clause: known wordings and what they stand for.  ``#`` is a number.
GRANTS = (
    "licensed under|released under|distributed under|redistributed under|available under|provided under|published under|"
    "covered under|shared under|offered under|modify it under|modify this program under|subject to|governed by|"
    "spdx license identifier|osi approved"
).split("|")
VERSIONS = "#|version #|v #|either version #".split("|")
LATER = "or later|or any later|or newer|or greater|or at your option any later|or at your option later".split("|")
NAMES = {
    "MIT": "mit|expat",
    "Apache": "apache|apache software",
    "AGPL": "affero general public|affero gpl|agpl|agplv",
    "LGPL": "lesser general public|library general public|lesser gpl|library gpl|lgpl|lgplv",
    "GPL": "general public|gpl|gplv",
    "GFDL": "free documentation|gfdl|fdl",
    "MPL": "mozilla public|mpl",
    "EPL": "eclipse public|epl",
    "BSD": "bsd",
    "ISC": "isc",
    "Zlib": "zlib",
    "BSL": "boost software|bsl",
    "CC0": "cc 0|creative commons 0|creative commons zero 0",
}
# Words between clauses that change nothing.
FILLERS = frozenset(
    "the a an terms conditions of and either both to you gnu license version clause universal international new modified "
    "revised simplified as published by free software foundation inc at your option".split()
)
CREATIVE_COMMONS = {"NC": ("nc", "noncommercial", "non commercial"), "SA": ("sa", "sharealike", "share alike"), "ND": ("nd", "noderivatives", "no derivatives")}
COUNTS = {"two": "2", "three": "3", "four": "4"}


def _clauses() -> dict[tuple[str, ...], str]:
    """Every known clause as its words, with its identifier."""
    known = {wording: name for name, wordings in NAMES.items() for wording in wordings.split("|")}
    known |= {wording: "grant" for wording in GRANTS} | {f"not {wording}": "refusal" for wording in GRANTS}
    known |= {wording: "version" for wording in VERSIONS} | {wording: "later" for wording in LATER}
    known |= {"or": "or", "license apache": "file", "license mit": "file"}
    for count in ("#", *COUNTS):
        known |= {f"bsd {count} clause": "BSD-Clause", f"{count} clause bsd": "BSD-Clause"}
    for begin in ("cc by", "cc attribution", "creative commons by", "creative commons attribution"):
        known[begin] = "CC-BY"
        for parts in (("NC",), ("SA",), ("ND",), ("NC", "SA"), ("NC", "ND")):
            for wording in product(*[CREATIVE_COMMONS[p] for p in parts]):
                known[" ".join([begin, *wording])] = "-".join(["CC-BY", *parts])
    return {tuple(wording.split()): name for wording, name in known.items()}


CLAUSES = _clauses()
LONGEST_CLAUSE = max(map(len, CLAUSES))
# What follows a name in a notice; the first rule that fits is taken.
NOTICE_RULES = (("version", "later"), ("version",), ())

# Only texts with one of these are taken apart.
HINT = re.compile(
    r"licen[sc]|redistribut|permission|public domain|\bunder\s+(?:the\s+|a\s+)?(?:mit|gnu|[al]?gpl|apache|bsd|isc|mpl|cc|creative)",
    re.IGNORECASE,
)
WORD = re.compile(r"[A-Za-z]+|[0-9]+(?:\.[0-9]+)*")
SENTENCE_END = re.compile(r"[.;:!?]+(?=[\"')\]]*(?:\s|$))")
TEXTS = Path(__file__).with_name("license_texts")
SHORTEST = 4  # words of a sentence that says something about a long licence
# The Affero licence is the other one with a section more.
AFFERO = "remote network interaction"


class Words:
    """The words of a text in lower case, numbers as ``#``, and where each one lies."""

    def __init__(self, text: str) -> None:
        found = list(WORD.finditer(text))
        self.raw = [m[0] for m in found]
        self.starts = [m.start() for m in found]
        self.ends = [m.end() for m in found]
        words = ["#" if w[0].isdigit() and w != "0" else w.lower() for w in self.raw]
        self.joined = " ".join(words)
        self.places, at = [], 0
        for w in words:
            self.places.append(at)
            at += len(w) + 1

    def index(self, place: int) -> int:
        """The word that holds this character of ``joined``."""
        return bisect_right(self.places, place) - 1


class Found(NamedTuple):
    """A name and its words, ``end`` exclusive."""

    name: str
    start: int
    end: int


def _pattern(sentence: str) -> re.Pattern[str]:
    return re.compile(r"\b" + sentence.replace(" *", r"(?: \S+){0,12}?") + r"(?!\w)")


PATTERNS = {name: _pattern(sentence) for name, sentence in SENTENCES.items()}


def split_sentences(text: str, words: Words) -> Iterator[Found]:
    """The sentences of a text, each as its words."""
    first = 0
    for end in [m.start() for m in SENTENCE_END.finditer(text)] + [len(text)]:
        last = bisect_left(words.starts, end)
        if last - first >= SHORTEST:
            begin = words.places[first]
            yield Found(words.joined[begin : words.places[last - 1] + len(words.raw[last - 1])], first, last)
        first = last


@cache
def long_licenses() -> tuple[dict[str, int], dict[str, dict[str, list[int]]]]:
    """Words in the sentences of each long licence, and the places of every sentence in each."""
    sizes: dict[str, int] = {}
    places: dict[str, dict[str, list[int]]] = defaultdict(dict)
    for path in sorted(TEXTS.glob("*.txt")):
        text = path.read_text(encoding="utf-8")
        sentences = list(split_sentences(text, Words(text)))
        sizes[path.stem] = sum(s.end - s.start for s in sentences)
        for i, s in enumerate(sentences):
            places[s.name].setdefault(path.stem, []).append(i)
    return sizes, dict(places)


def full_texts(text: str, words: Words) -> list[Found]:
    """Long licences of which the text has at least half; where several fit, the one with most words."""
    sizes, places = long_licenses()
    runs: dict[str, list[list[int]]] = defaultdict(list)  # first and last word, words found, place in the licence
    for s in split_sentences(text, words):
        for name, own in places.get(s.name, {}).items():
            run = runs[name][-1] if runs[name] else None
            following = next((i for i in own if run and i > run[3]), None)
            if following is None:
                runs[name].append([s.start, s.end, s.end - s.start, own[0]])
            else:
                run[1:] = [s.end, run[2] + s.end - s.start, following]
    fit = [(n, n / sizes[name], name, a, b) for name, own in runs.items() for a, b, n, _ in own if 2 * n >= sizes[name]]
    chosen: list[Found] = []
    for _, _, name, a, b in sorted(fit, reverse=True):
        if all(b <= c.start or c.end <= a for c in chosen):
            inside = words.joined[words.places[a] : words.places[b - 1]]
            chosen.append(Found("AGPL-3" if name == "GPL-3" and AFFERO in inside else name, a, b))
    return chosen


def short_texts(words: Words, rules: tuple[LicenseRule, ...]) -> list[Found]:
    """Licences whose sentences follow each other with no more than list signs between them."""
    known = []
    for name, pattern in PATTERNS.items():
        known += [Found(name, words.index(m.start()), words.index(m.end() - 1) + 1) for m in pattern.finditer(words.joined)]
    known.sort(key=lambda f: (f.start, list(PATTERNS).index(f.name)))
    known = [f for i, f in enumerate(known) if i == 0 or f.start >= known[i - 1].end]
    runs: list[list[Found]] = []
    for f in known:
        between = words.raw[runs[-1][-1].end : f.start] if runs else []
        # The acknowledgement of the old BSD licence ends in names of any length.
        after_names = bool(runs) and runs[-1][-1].name == "bsd-advertising" and len(between) <= 20
        if runs and (after_names or (len(between) <= 3 and all(len(w) <= 3 for w in between))):
            runs[-1].append(f)
        else:
            runs.append([f])
    out = []
    for run in runs:
        at, names = 0, tuple(f.name for f in run)
        while at < len(run):
            rule = next((r for r in rules if names[at : at + len(r.sentences)] == r.sentences), None)
            if rule:
                out.append(Found(rule.license, run[at].start, run[at + len(rule.sentences) - 1].end))
            at += len(rule.sentences) if rule else 1
    return out


def clauses_of(text: str, words: Words) -> list[list[Found]]:
    """The known clauses of notices in order, in runs without any other words between them.

    A run begins with a grant; the end of a sentence ends it, a semicolon or colon does not.
    """
    plain = ["license" if w == "licence" else w for w in words.joined.replace("licenced", "licensed").split(" ")]
    ends = {bisect_left(words.starts, m.start()) for m in SENTENCE_END.finditer(text) if m[0][0] in ".!?"}
    runs: list[list[Found]] = []
    at, within = 0, False
    while at < len(plain):
        within = within and at not in ends
        for n in range(min(LONGEST_CLAUSE, len(plain) - at), 0, -1):
            name = CLAUSES.get(tuple(plain[at : at + n]))
            if name:
                break
        if name in ("grant", "refusal"):
            runs.append([])
            within = name == "grant"
        if name and within:
            runs[-1].append(Found(name, at, at + n))
        elif not name:
            within = within and plain[at] in FILLERS
        at += n if name else 1
    return [run for run in runs if run]


def _full_name(name: Found, version: Found | None, later: bool, words: Words) -> str:
    """The name with the version that the notice gives."""
    if name.name == "BSD-Clause":
        count = next(w for w in words.raw[name.start : name.end] if w[0].isdigit() or w.lower() in COUNTS)
        return f"BSD-{COUNTS.get(count.lower(), count)}-Clause"
    if version is None:
        return name.name
    number = words.raw[version.end - 1]
    if name.name in ("GPL", "LGPL", "AGPL"):
        number = number.removesuffix(".0")
    elif "." not in number:
        number += ".0"
    return f"{name.name}-{number}" + ("-or-later" if later else "")


def notices(text: str, words: Words) -> list[Found]:
    """Licences named by notices such as "released under the ... licence"; one notice may name several."""
    out = []
    for run in clauses_of(text, words):
        start, at = run[0].start, 1
        while at < len(run):
            if run[at].name in ("or", "file", "version", "later", "grant"):
                at += 1
                continue
            following = tuple(c.name for c in run[at + 1 : at + 3])
            rule = next(r for r in NOTICE_RULES if following[: len(r)] == r)
            version = run[at + 1] if rule else None
            out.append(Found(_full_name(run[at], version, "later" in rule, words), start, run[at + len(rule)].end))
            at += 1 + len(rule)
            start = run[at].start if at < len(run) else start
    return out


def find_licenses(text: str, rules: tuple[LicenseRule, ...] = RULES) -> list[tuple[str, int, int]]:
    """Licences with the characters they cover, in order of appearance.

    What a full text says about itself or others is not a finding of its own.
    """
    if not HINT.search(text):
        return []
    words = Words(text)
    whole = full_texts(text, words)
    others = [f for f in short_texts(words, rules) + notices(text, words) if all(f.end <= w.start or w.end <= f.start for w in whole)]
    found = sorted(whole + others, key=lambda f: (f.start, f.end))
    return [(f.name, words.starts[f.start], words.ends[f.end - 1]) for f in found]


def scan_licenses(docs: DataFrame, rules: tuple[LicenseRule, ...] = RULES) -> DataFrame:
    """``doc_id, licenses, places`` for every row of ``docs``.

    ``licenses`` are the distinct names in order of first appearance, ``places``
    all findings with their characters (``end`` exclusive).  Both are empty for
    a null or empty text and for one without a known licence.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_licenses(text or "", rules) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "licenses": [list(dict.fromkeys(name for name, _, _ in f)) for f in found],
                    "places": [[{"license": n, "start": a, "end": b} for n, a, b in f] for f in found],
                }
            )

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInPandas(
        scanned, f"doc_id {kind}, licenses array<string>, places array<struct<license:string,start:int,end:int>>"
    )
