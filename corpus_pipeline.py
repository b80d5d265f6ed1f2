"""From raw documents to packed training sequences.

Every stage works on all that the one before it kept, written as Parquet in
between. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.decontaminate import drop_leaks
from ledgerlens.llm.frames import stored
from ledgerlens.llm.jaccard_join import drop_near_copies
from ledgerlens.llm.packing import pack_documents
from ledgerlens.llm.quality import keep_good
from ledgerlens.llm.secret_scan import redact_documents
from ledgerlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return keep_good(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: five-word shingles, 80 % alike."""
    return drop_near_copies(docs, n=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in the texts."""
    return redact_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", good_documents),
    ("near_copies", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
