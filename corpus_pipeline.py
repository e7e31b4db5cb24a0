"""From raw documents to sampled token sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns of
the documents table; the last one returns token sequences. ``run`` applies them in order and writes
each stage's result before the next one reads it, so a failed run loses one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import combination_join, lattice_sampling, rule_forest, secret_ledger, winnowing
from kestrel.llm.jobs import tokenizer_path
from kestrel.session import run_folder, stored
from kestrel.sources.tables import read_table


def kept_by(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` keeps, with the columns of ``docs``.

    While it runs, all columns but ``doc_id`` and ``text`` have names of their own, so that no column that
    ``choose`` adds takes the place of one of theirs.
    """
    own = [name if name in ("doc_id", "text") else f"_column_{i}" for i, name in enumerate(docs.columns)]
    return choose(docs.toDF(*own)).select(*[F.col(inner).alias(name) for inner, name in zip(own, docs.columns)])


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the fixed limits or look unlike good documents."""
    labels = read_table(spark, data_dir, "labels")
    return kept_by(docs, lambda own: rule_forest.judge(own, labels).where("kept"))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with at least 80 % of their five-word shingles in common."""
    return kept_by(docs, combination_join.one_of_each_group)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in a benchmark."""
    items = read_table(spark, data_dir, "benchmark")
    return kept_by(docs, lambda own: winnowing.with_contamination(own, items).where("not contaminated"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; all documents stay."""
    return kept_by(docs, secret_ledger.without_secrets)


def segmentations(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled token sequences per document."""
    return lattice_sampling.sampled_segmentations(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("benchmark passages", benchmark_passages),
    ("secrets", secrets),
    ("segmentations", segmentations),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, data_dir), folder, f"stage-{number}")
    return docs
