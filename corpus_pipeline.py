"""From raw documents to tokens: the stages of a training corpus.

Each stage takes the documents that the one before it kept and writes its own
result, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.jobs.tables import table
from cobasket.llm.byte_bpe import encode_documents, read_ranks
from cobasket.llm.decontamination import drop_contaminated
from cobasket.llm.expressions import saved
from cobasket.llm.jaccard_join import drop_near_copies
from cobasket.llm.jobs import rank_file
from cobasket.llm.personal_data import fit_span_model, redact
from cobasket.llm.quality_rules import keep_good_documents


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, table(spark, data_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs, fit_span_model(spark))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to."""
    return encode_documents(docs, read_ranks(rank_file()))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written as Parquet and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
