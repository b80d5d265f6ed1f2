"""Quality rules judged per document and per host.

A host (the documents' ``source``) whose documents break a rule much more often
than those of others is rejected as a whole. Rates of hosts with few documents
are drawn towards the corpus's rate by a beta prior fitted to all hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import SPACES, let, stored
from ledgerlens.operators.broadcast import bounded_broadcast

#: Words in a window whose repetition counts.
WINDOW = 8
#: A host is rejected when its failure rate of any rule is surely above this, and above so many times the corpus's.
MAX_FAILURE_RATE = 0.25
MAX_TIMES_USUAL = 3.0
#: How sure: standard deviations of the rate's beta distribution below its mean.
DEVIATIONS = 3.0
#: Prior strengths in documents: the least, and the one for hosts that don't differ.
PRIOR_DOCUMENTS = (1.0, 1e6)


def _repeated_words(words: Column) -> Column:
    """Words in windows that occur more than once in ``words``."""

    def covered(found: Column) -> Column:
        # Sorted by hash, the copies of a window are neighbours.
        repeats = F.filter(found, lambda x, i: ((i > 0) & (F.get(found, i - 1)["hash"] == x["hash"]))
                           | F.coalesce(F.get(found, i + 1)["hash"] == x["hash"], F.lit(False)))
        starts = F.sort_array(F.transform(repeats, lambda x: x["at"]))
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, at: F.struct((a["n"] + at + WINDOW - F.greatest(at, a["end"])).alias("n"),
                                   (at + WINDOW).alias("end")),
            lambda a: a["n"],
        )

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    def count(found: Column) -> Column:
        placed = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(F.sort_array(placed), covered))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(let(hashes, windows), count))


def score_documents(documents: DataFrame) -> DataFrame:
    """``document`` (the whole row), its ``host``, and the figures the rules need.

    A null text has no words. The row is nested, so no column of it can clash
    with a figure.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("words")
    return (
        documents.select(F.struct("*").alias("document"))
        .withColumn("words", F.array_remove(F.split(text, SPACES), ""))
        .select(
            "document",
            F.col("document.source").alias("host"),
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )
    )


def rules() -> dict[str, Column]:
    """Failures by rule, over the columns of ``score_documents``."""
    n = F.col("n_words")
    return {
        "short": n < 20,
        "repetitive": 100 * F.col("n_repeat_words") > 30 * n,
        "symbols": 10 * F.col("n_symbols") > 3 * n,
        "word_length": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
    }


def host_rates(scored: DataFrame) -> DataFrame:
    """Documents and shrunk failure rates of each host, and whether it is rejected.

    What counts is how high a host's rate is at least, so one with few documents
    needs more failures.

    The prior's mean is the corpus's rate. Its strength follows from how much
    the hosts' rates differ beyond what their numbers of documents explain.
    """
    names = list(rules())
    hosts = scored.filter(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_documents"),
        *(F.sum(failed.cast("long")).alias(name) for name, failed in rules().items()),
    )
    docs = F.col("n_documents")
    means = hosts.agg(
        *(F.try_divide(F.sum(x), F.sum(docs)).alias(f"{x}_mean") for x in names),
        F.avg(1 / docs).alias("one_over_n"),
        *(F.var_samp(F.col(x) / docs).alias(f"{x}_spread") for x in names),
    )

    def shrunk(x: str) -> tuple[Column, Column]:
        """The rate, and whether it is too high."""
        mean, spread = F.col(f"{x}_mean"), F.col(f"{x}_spread")
        noise = mean * (1 - mean) * F.col("one_over_n")
        weak, strong = map(F.lit, PRIOR_DOCUMENTS)
        strength = F.when(spread > noise, F.least(F.greatest(mean * (1 - mean) / (spread - noise) - 1, weak), strong))
        strength = F.coalesce(strength, strong)
        rate = (F.col(x) + mean * strength) / (docs + strength)
        least = rate - DEVIATIONS * F.sqrt(rate * (1 - rate) / (docs + strength + 1))
        return rate, (least > MAX_FAILURE_RATE) & (least > MAX_TIMES_USUAL * mean)

    rates = {x: shrunk(x) for x in names}
    rejected = reduce(Column.__or__, (high for _, high in rates.values()))
    return hosts.crossJoin(F.broadcast(means)).select(
        "host", "n_documents", *(rate.alias(f"{x}_rate") for x, (rate, _) in rates.items()), rejected.alias("host_rejected"))


def judge(scored: DataFrame) -> DataFrame:
    """``scored`` with base_failed, host_rejected and kept.

    ``base_failed`` tells of the rules for short and repetitive texts only. A
    document is kept when it passes all rules and its host isn't rejected.
    Documents without a host are judged by their own figures alone.
    ``scored`` is read twice, so store it first.
    """
    failed = rules()
    hosts = bounded_broadcast(stored(host_rates(scored).select("host", "host_rejected"), "quality-hosts"))
    rejected = F.coalesce(F.col("host_rejected"), F.lit(False))
    return (
        scored.join(hosts, "host", "left")
        .withColumn("host_rejected", rejected)
        .withColumn("base_failed", failed["short"] | failed["repetitive"])
        .withColumn("kept", ~reduce(Column.__or__, failed.values()) & ~F.col("host_rejected"))
    )


def document_verdicts(documents: DataFrame) -> DataFrame:
    """Figures and verdict for every document (doc_id, text, source); the text is not kept."""
    figures = score_documents(documents.select("doc_id", "text", "source"))
    figures = figures.withColumn("doc_id", F.col("document.doc_id")).drop("document")
    return judge(stored(figures, "quality-figures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host_rejected",
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents whose own figures and whose host pass, with their columns unchanged."""
    judged = judge(stored(score_documents(documents), "quality-scored"))
    return judged.filter("kept").select("document.*")
