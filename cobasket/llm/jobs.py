"""Corpus jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that applies one
operator of this package, with the settings used in production, to every row of
its table and reduces texts, spans and files to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobasket.jobs.tables import table
from cobasket.llm.byte_bpe import encoded_digests, read_ranks
from cobasket.llm.decontamination import contamination
from cobasket.llm.expressions import saved
from cobasket.llm.jaccard_join import near_copies
from cobasket.llm.licenses import scan_licenses
from cobasket.llm.personal_data import KINDS, find_spans, fit_span_model, span_text
from cobasket.llm.quality_rules import judge_documents
from cobasket.llm.resharding import document_size, reshard, with_slots
from cobasket.llm.source_mix import mix_sources
from cobasket.llm.toxicity import fit_toxicity
from cobasket.llm.url_rules import SECTION_RULES, judge_urls
from cobasket.llm.warc_archives import read_archives, write_archives
from cobasket.session import run_folder

SHARDS = 16
TOXIC_FROM = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def rank_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and read its record back."""
    path = run_folder(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, as counts, a digest and text."""
    found = find_spans(table(spark, data_dir, "documents"), fit_span_model(spark))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    every = F.concat("strict", F.sort_array("added"))
    return found.select(
        "doc_id", *counts, F.sha2(span_text(F.col("strict")), 256).alias("base_sha256"), span_text(every).alias("spans")
    )


def reshard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the documents over 16 shards of nearly equal size.

    At present a document lies in the shard that the name of its file falls to.
    """
    present = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(SHARDS)).cast("int")
    docs = table(spark, data_dir, "documents").select("doc_id", "text", present.alias("shard"))
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    stored = reshard(docs, SHARDS).select("doc_id", document_size().alias("size"), checksum, F.lit("bytes").alias("law"), "shard")
    return with_slots(saved(stored, "stored-documents")).withColumn("grown_shard", F.lit(None).cast("int"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the benchmark covers."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is never learned from."""
    docs = table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_toxicity(docs, table(spark, data_dir, "labels"), ~held_out)
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return encoded_digests(table(spark, data_dir, "documents"), read_ranks(rank_file()))


def find_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licenses(table(spark, data_dir, "documents"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return near_copies(table(spark, data_dir, "documents"), width=3, percent=90)


def judge_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The allow and block list applied to every page."""
    return judge_urls(table(spark, data_dir, "pages"), SECTION_RULES)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
