"""Toxicity scores from boosted trees over a few dense features.

The word list behind the densities holds common insults and what the labels
teach: words and word beginnings that are much more frequent in documents
labelled toxic than in others.  Every
document is then described by how dense such words are, how close they stand to
a second-person pronoun, and by its capitals, punctuation and obfuscated
spellings.  Boosted trees turn that into a score, which isotonic regression
calibrates on labelled documents the trees have not seen.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobasket.llm.boosting import CalibratedTrees, fit_calibrated_trees
from cobasket.llm.expressions import saved

# Labelled documents used for fitting, at most about this many.
SAMPLE = 16_000
BEGINNINGS = (4, 5, 6)  # letters
LEAST_DOCUMENTS = 4  # toxic ones, for a term of the list
LEAST_ODDS = 8.0
LARGEST_LIST = 5_000
NEAR = 6  # words between a listed word and a pronoun

# "You" and "your" in the languages of the corpus.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine deinen ihr euch euer "
    "tu te toi ton ta tes vous votre vos usted ustedes tú ti tus vosotros".split()
)
# Common insults in the languages of the corpus.
INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb fool loser losers scum trash garbage worthless pathetic disgusting clown "
    "imbecile jerk bastard freak dummkopf trottel abschaum versager widerlich dumm idiote crétin imbécile ordure "
    "minable dégoûtant idiota estúpido estúpida imbécil basura patético asqueroso".split()
)
WORDS = re.compile(r"\w+(?:[*@$!]\w+)*")
REMEMBERED_WORDS = 400_000
SPELLED = str.maketrans("013457@$!", "oieastasi")  # digits and signs written for letters


def terms_of(word: str) -> list[str]:
    """What a word is looked up as: itself and its beginnings."""
    return [word] + [word[:n] + "-" for n in BEGINNINGS if len(word) >= n]


def words_of(text: str) -> list[str]:
    return WORDS.findall(text.lower())


def plain(word: str) -> str:
    """An obfuscated spelling as letters only."""
    return re.sub(r"[\W_]", "", word.translate(SPELLED))


# What a word is: listed, listed once its spelling is undone, and with other signs than letters.
LISTED, SPELLED_OUT, ODD = 1, 2, 4


class WordKinds(dict):
    """The kind of each word, worked out when it is first met."""

    def __init__(self, terms: frozenset[str]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        kind = 0 if word.isalpha() else ODD
        if not self.terms.isdisjoint(terms_of(word)):
            kind |= LISTED
        elif kind and not word.isdigit() and not self.terms.isdisjoint(terms_of(plain(word))):
            kind |= SPELLED_OUT
        if len(self) < REMEMBERED_WORDS:
            self[word] = kind
        return kind


def features_of(text: str, known: WordKinds) -> list[float]:
    """Dense features of a whole text; all zero for one without words."""
    words = words_of(text)
    n = len(words)
    if not n:
        return [0.0] * 9
    kinds = list(map(known.__getitem__, words))
    odd = n - kinds.count(0) - kinds.count(LISTED)
    spelled = kinds.count(SPELLED_OUT | ODD)
    n_hits = n - kinds.count(0) - kinds.count(ODD)
    hits = [i for i, kind in enumerate(kinds) if kind & (LISTED | SPELLED_OUT)] if n_hits else []
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    raw = text.encode()
    return [
        math.log1p(n_hits),
        n_hits / n,
        math.log1p(len({words[i] for i in hits})),
        addressed / n,
        spelled / n,
        odd / n,
        (len(raw) - len(raw.translate(None, CAPITALS))) / len(raw),
        (raw.count(b"!") + raw.count(b"?")) / len(raw),
        math.log1p(n),
    ]


CAPITALS = bytes(range(65, 91))


def _sample(docs: DataFrame, labels: DataFrame, usable: Column, size: int) -> DataFrame:
    """A bounded sample of labelled texts: ``text, label, fold``, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1) & usable).select("doc_id", F.col("toxic").cast("long").alias("label"))
    share = min(1.0, size / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4)).alias("fold")
    return saved(texts.select("text", "label", fold), "labelled")


def learn_terms(sample: DataFrame, largest_list: int = LARGEST_LIST) -> frozenset[str]:
    """Words and beginnings that mark toxic documents of the sample (``text, label``), the most frequent ``largest_list``."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(t, label) for text, label in zip(batch["text"], batch["label"]) for t in {t for w in set(words_of(text)) for t in terms_of(w)}]
            yield pd.DataFrame(rows, columns=["term", "label"])

    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic = F.sum("label")
    clean = F.count(F.lit(1)) - toxic
    odds = ((toxic + 0.5) / max(1, n.get(1, 0))) / ((clean + 0.5) / max(1, n.get(0, 0)))
    terms = (
        sample.mapInPandas(found, "term string, label long")
        .groupBy("term")
        .agg(toxic.alias("toxic"), odds.alias("odds"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("odds") >= LEAST_ODDS))
        .orderBy(F.desc("toxic"), F.desc("odds"), "term")
        .limit(largest_list)
    )
    return INSULTS | {r["term"] for r in terms.collect()}


def with_features(docs: DataFrame, terms: frozenset[str]) -> DataFrame:
    """``docs`` with ``features`` in place of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordKinds(shared.value)
        for batch in batches:
            features = [features_of(text or "", known) for text in batch["text"]]
            yield batch.drop(columns="text").assign(features=features)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return docs.select(*[f.name for f in kept], "text").mapInPandas(described, f"{schema}, features array<double>")


class ToxicityModel:
    """Learned terms and calibrated trees."""

    def __init__(self, terms: frozenset[str], trees: CalibratedTrees):
        self.terms, self.trees = terms, trees

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for every row; null and empty texts are scored as texts without words."""
        return self.trees.score(with_features(docs.select("doc_id", "text"), self.terms))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    sample_size: int = SAMPLE,
    largest_list: int = LARGEST_LIST,
) -> ToxicityModel:
    """Learn from the ``toxic`` labels (0 or 1) of documents for which ``usable`` holds.

    The fit uses about ``sample_size`` labelled documents at most and keeps at
    most ``largest_list`` learned terms, those in the most toxic documents; both
    bound what a task holds in memory.  Every document is scored in full.
    Without usable labels of both kinds every score is the same.
    """
    sample = _sample(docs, labels, F.lit(True) if usable is None else usable, sample_size)
    terms = learn_terms(sample.where("fold != 0"), largest_list)
    return ToxicityModel(terms, fit_calibrated_trees(saved(with_features(sample, terms), "features")))
