"""Ready jobs of ``(spark, data_dir)`` over documents, pages and benchmark items."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import (combination_join, importance_sampling, lattice_sampling, page_blocks, rule_forest, secret_ledger,
                         suffix_groups, token_alignment, token_counts, warc_bundles, wavelet_shards, winnowing, word_lexicon)
from kestrel.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, found through a ledger of scanned contents."""
    return secret_ledger.document_secrets(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of all documents and whether each is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return rule_forest.judge(docs, read_table(spark, data_dir, "labels")).select(
        "doc_id", *rule_forest.COUNTS, "base_failed", "kept", "path")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return winnowing.contamination_report(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 50-byte strings of earlier ones."""
    return suffix_groups.removal_report(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word shingles in common."""
    return combination_join.near_copy_groups(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return page_blocks.page_texts(read_table(spark, data_dir, "pages"))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document into vocabulary pieces."""
    return lattice_sampling.sampled_segmentations(read_table(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC records in seekable bundles; one row per record read back."""
    return warc_bundles.archive_pages(read_table(spark, data_dir, "pages"))


def document_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in wavelet shards; position, length and checksum of each."""
    return wavelet_shards.token_shards(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_budget(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document through a lexicon of frequent words, and the text decoded from them."""
    return word_lexicon.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return importance_sampling.ranked_draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer overlap in every document."""
    return token_alignment.alignment_report(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                                            tokenizer_path("piece_bpe_32k.model"))
