"""The corpus operators over the stored tables ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontaminate,
    jaccard_join,
    main_text,
    ngram_model,
    packing,
    periodic_runs,
    personal_data,
    quality,
    repeats,
    secret_scan,
    sharding,
    warc,
    whitening,
)
from ledgerlens.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 16 shards, and its shard after one more is added."""
    tree = sharding.region_tree(regions=2, racks=2, shards=4)
    return sharding.place_documents(read_table(spark, root, "documents"), tree, sharding.with_new_region(tree))


def host_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict of every document, its host's failures included."""
    return quality.document_verdicts(read_table(spark, root, "documents"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.scan_documents(read_table(spark, root, "documents"))


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of every archived page."""
    return warc.derivatives(read_table(spark, root, "pages"), date="2025-01-01T00:00:00Z")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents' tokens in sequences of 2048."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def ngram_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probabilities of all documents; a hashed fifth of them doesn't train the model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    documents = read_table(spark, root, "documents").select("doc_id", "text", held_out.alias("held_out"))
    return ngram_model.score_documents(documents)


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles are 90 % alike."""
    return jaccard_join.link_documents(read_table(spark, root, "documents"), n=3, percent=90)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    return repeats.remove_repeats(read_table(spark, root, "documents"), window=13)


def periodic_stretches(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every text: their number, the one with most turns, and digests."""
    found = periodic_runs.collapse_runs(documents)
    # length / period as cross products, which are exact; equal ones keep the earlier run.
    most = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.expr("1000 * most.length div most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight widest whitened components of every embedding, one to a row."""
    # In 1024ths and far from zero: equal vectors group, sums are exact, and only centred products stay precise.
    x = whitening.fixed_point(F.col("embedding"), steps=1024, offset=100_000)
    found = whitening.whiten_vectors(read_table(spark, root, "embeddings").select("vec_id", x.alias("x")), components=8)
    component = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "component")
    return found.select("vec_id", "n", "deviation", "identity_error", component).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("component.whitened").alias("whitened"), F.col("component.explained").alias("explained"), "identity_error")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, and its length."""
    return main_text.extract_main_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
