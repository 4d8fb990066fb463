"""Corpus jobs over a folder of Parquet tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import bpe, decontamination, language_model, line_dedup, near_duplicates, passages, personal_data, phrases, quality, token_counts, url_filter, warc

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to token ids, decode them again, and give sizes and digests of both."""
    return bpe.digests(_table(spark, root, "documents"), bpe.read_ranks(_tokenizer(tokenizers, BYTE_VOCABULARY)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items, and where."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat themselves or are too short, with the measures behind it."""
    return quality.repetition_report(_table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already has."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, removed="n_removed_lines")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back and describe it."""
    return warc.archive_pages(spark, _table(spark, root, "pages"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which page urls to keep, by host rules and by a character model for the rest."""
    return url_filter.judge_urls(_table(spark, root, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"), size=3, percent=90)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's context."""
    tokenizer = token_counts.read_tokenizer(_tokenizer(tokenizers, WORD_TOKENIZER))
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is under a model of the corpus; a seventh of the documents is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(_table(spark, root, "documents"), held_out)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Emails, addresses, cards and phone numbers in every document, by patterns and by a trained tagger."""
    docs = _table(spark, root, "documents")
    return personal_data.find_personal_data(docs, personal_data.learn(docs))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes or more that occur elsewhere, and a digest of the rest."""
    cut = passages.cut_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Phrases whose words belong together, the strongest 2,000 of each language."""
    return phrases.collocations(_table(spark, root, "documents"))
