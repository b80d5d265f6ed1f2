"""Remove passages that an earlier document already has.

Only passages that could repeat are indexed. From every window of words one
short n-gram is chosen by its hash; equal windows choose equal n-grams, so a
window whose n-gram occurs in one text alone is new. The passages around the
other n-grams go to the shard of that n-gram. A shard builds a compressed
FM-index of its passages, streams them through backward search, and reports
the stretches whose match in an earlier document is a window long or longer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.fm_index import WordIndex
from ledgerlens.llm.frames import stored
from ledgerlens.llm.words import Words, hash_chunks, mix

#: Words of the n-gram that stands for a window.
SEED = 3

PASSAGES = "shard int, passages binary, texts binary, owners binary, starts binary, known binary"
STRETCHES = "text_id long, low int, high int"
KEPT = "doc_id long, n_words long, n_removed long, kept_sha256 string"


def _seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that stands for the window from each word on, and whether there is a window."""
    grams = words.windows(SEED)[0]
    whole = np.repeat(words.starts[1:], words.lengths()) - np.arange(len(grams)) >= window
    span, width = window - SEED + 1, 1
    while width < span:  # minima of doubling stretches
        step = min(width, span - width)
        grams = np.minimum(grams, np.concatenate([grams[step:], grams[len(grams) - step :]])[: len(grams)])
        width += step
    return grams, whole


def _repeated_seeds(documents: DataFrame, window: int) -> DataFrame:
    """text_id and the seeds that it shares with other texts."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words in hash_chunks(batch.column(1)):
                grams, whole = _seeds(words, window)
                new = whole.copy()
                new[1:] &= ~(whole[:-1] & (grams[1:] == grams[:-1]))
                texts, grams = ids[first + words.owners()[new]], grams[new].view(np.int64)
                order = np.lexsort((texts, grams))  # copies within the chunk count once
                texts, grams = texts[order], grams[order]
                once = np.ones(len(grams), bool)
                once[1:] = (grams[1:] != grams[:-1]) | (texts[1:] != texts[:-1])
                yield pa.record_batch([pa.array(grams[once]), pa.array(texts[once])], ["seed", "text_id"])

    rows = documents.select("text_id", "text").mapInArrow(seeds, "seed long, text_id long")
    everywhere = Window.partitionBy("seed").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        rows.withColumn("shared", F.min("text_id").over(everywhere) != F.max("text_id").over(everywhere))
        .filter("shared").groupBy("text_id").agg(F.collect_set("seed").alias("seeds"))
    )


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _packed_words(documents: DataFrame) -> DataFrame:
    """Documents with their words compressed, so that they cost less to move, and a digest of them all."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=5)
        for batch in batches:
            lengths, bodies = [], []
            for text in batch.column(3):
                words = (text.as_py() or "").encode().split()  # many objects: one text's at a time
                lengths.append(len(words))
                bodies.append(b" ".join(words))
            yield pa.record_batch([
                *batch.columns[:3], pa.array(lengths, pa.int64()),
                pa.array([hashlib.sha256(b).hexdigest() for b in bodies], pa.string()),
                pa.array([squeeze.compress(b) for b in bodies], pa.binary()),
            ], ["doc_id", "owner", "text_id", "n_words", "digest", "body"])

    return documents.select("doc_id", "owner", "text_id", "text").mapInArrow(
        pack, "doc_id long, owner long, text_id long, n_words long, digest string, body binary")


def _unpacked(bodies: pa.Array) -> pa.Array:
    expand = zstandard.ZstdDecompressor()
    return pa.array([expand.decompress(b.as_py()) for b in bodies], pa.large_binary())


def _sifted(documents: DataFrame, window: int) -> DataFrame:
    """Documents with their result, or with words and seeds where that needs the index.

    Copies of an earlier text are repeats from end to end.
    """
    last = F.lit(2**63 - 1)
    # A document without an id comes after all others.
    rows = documents.select("doc_id", F.coalesce("doc_id", last).alias("owner"), F.xxhash64("text").alias("text_id"), "text")
    firsts = rows.groupBy("text_id").agg(F.min("owner").alias("first"))
    seeds = firsts.join(_repeated_seeds(rows, window), "text_id", "left")
    marks = rows.select("owner", "text_id").distinct().join(seeds, "text_id").select(
        "owner", "text_id", "first", F.when(F.col("first") == F.col("owner"), F.col("seeds")).alias("seeds"))
    copy = (F.col("first") < F.col("owner")) & (F.col("n_words") >= window)
    return _packed_words(rows).join(marks, ["owner", "text_id"]).select(
        "doc_id", "owner", "text_id", "n_words",
        F.when(copy, F.col("n_words")).otherwise(0).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.col("digest")).alias("kept_sha256"),
        F.when(F.col("seeds").isNotNull(), F.col("body")).alias("body"),
        "seeds",
    )


def _passages(open_texts: DataFrame, window: int, shards: int) -> DataFrame:
    """The passages around shared seeds, dealt into shards.

    Of equal passages in a chunk only the first goes to the index. The others
    are known repeats, and travel as places without words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            squeeze = zstandard.ZstdCompressor(level=5)
            owners, ids = (batch.column(i).to_numpy() for i in (0, 1))
            bodies = _unpacked(batch.column(2))
            for first, words in hash_chunks(bodies):
                count = len(words.starts) - 1
                seeds, whole = _seeds(words, window)
                own = batch.column(3).slice(first, count)
                shared = np.sort(mix(own.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                                 + np.repeat(np.arange(count), own.value_lengths().to_numpy(zero_copy_only=False)).astype(np.uint64))
                asked = mix(seeds) + words.owners().astype(np.uint64)
                near = np.minimum(np.searchsorted(shared, asked), len(shared) - 1)
                hit = whole & (shared[near] == asked)
                begins = hit.copy()
                begins[1:] &= ~(hit[:-1] & (seeds[1:] == seeds[:-1]) & (words.owners()[1:] == words.owners()[:-1]))
                ends = hit.copy()
                ends[:-1] &= ~(hit[1:] & ~begins[1:])
                low, high = np.flatnonzero(begins), np.flatnonzero(ends) + window
                text = words.owners()[low]
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
                    words.hashes * _weights(len(words.hashes)), dtype=np.uint64)])
                content = mix((sums[high] - sums[low]) * _weights(len(words.hashes), inverse=True)[low]) + (high - low).astype(np.uint64)
                owner = owners[first + text]
                order = np.lexsort((low, owner, content))
                low, high, text, owner, content = (x[order] for x in (low, high, text, owner, content))
                lead = np.ones(len(low), bool)
                lead[1:] = content[1:] != content[:-1]
                # Rows of one document don't make each other repeats.
                leader = np.maximum.accumulate(np.where(lead, np.arange(len(low)), 0))
                repeat = ~lead & (owner[leader] < owner)
                shard = np.where(repeat, ids[first + text].view(np.uint64) % np.uint64(shards), seeds[low] % np.uint64(shards))
                split = {int(t): bodies[first + int(t)].as_py().split() for t in np.unique(text)}
                rows = []
                for s in np.unique(shard):
                    new, old = np.flatnonzero((shard == s) & ~repeat), np.flatnonzero((shard == s) & repeat)
                    starts = low - words.starts[text]
                    known = np.stack([ids[first + text[old]], starts[old], starts[old] + high[old] - low[old]])
                    parts = (
                        b"\n".join(b" ".join(split[int(text[i])][starts[i] : starts[i] + high[i] - low[i]]) for i in new),
                        ids[first + text[new]].tobytes(), owner[new].tobytes(), starts[new].tobytes(), known.astype(np.int64).tobytes(),
                    )
                    rows.append((int(s), *map(squeeze.compress, parts)))
                if rows:
                    names = [f.split()[0] for f in PASSAGES.split(", ")]
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), *[pa.binary()] * 5))], names)

    return open_texts.select("owner", "text_id", "body", "seeds").mapInArrow(cut, PASSAGES)


_FACTOR = 0xD6E8FEB86659FD93


def _weights(n: int, inverse: bool = False) -> np.ndarray:
    out = np.full(n, pow(_FACTOR, -1, 1 << 64) if inverse else _FACTOR, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _stretches(window: int):
    """Searches one shard's passages in an index of them."""

    def search(rows: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor()
        lists = {c: [expand.decompress(x.as_py()) for x in rows.column(c)]
                 for c in ("passages", "texts", "owners", "starts", "known")}
        known = np.concatenate([np.frombuffer(x, np.int64).reshape(3, -1) for x in lists["known"]], axis=1)
        texts, owners, starts = (np.frombuffer(b"".join(lists[c]), np.int64) for c in ("texts", "owners", "starts"))
        found = [known]
        if len(texts):
            passages = pa.array([p for x in lists["passages"] if x for p in x.split(b"\n")], pa.large_binary()).dictionary_encode()
            place = passages.indices.to_numpy()  # equal passages are indexed and searched once
            first = np.full(len(passages.dictionary), np.iinfo(np.int64).max)
            np.minimum.at(first, place, owners)
            parts = [words for _, words in hash_chunks(passages.dictionary)]
            codes = np.unique(np.concatenate([w.hashes for w in parts]), return_inverse=True)[1] + 1
            bounds = np.concatenate([[0], np.cumsum(np.concatenate([w.lengths() for w in parts]))])
            earliest = WordIndex(codes, bounds, first, window).earliest_owners(codes, bounds)
            sizes = np.diff(bounds)[place]
            begin = np.cumsum(sizes) - sizes
            passage = np.repeat(np.arange(len(place)), sizes)
            old = earliest[np.arange(sizes.sum()) + (bounds[:-1][place] - begin)[passage]] < owners[passage]
            begins, ends = old.copy(), old.copy()
            begins[1:] &= ~(old[:-1] & (passage[1:] == passage[:-1]))
            ends[:-1] &= ~(old[1:] & (passage[1:] == passage[:-1]))
            low, high = np.flatnonzero(begins), np.flatnonzero(ends) + window
            of = passage[low]
            shift = (starts - begin)[of]
            found.append(np.stack([texts[of], low + shift, high + shift]))
        text, low, high = np.concatenate(found, axis=1)
        return pa.table({"text_id": text, "low": low.astype(np.int32), "high": high.astype(np.int32)})

    return search


def remove_repeats(documents: DataFrame, window: int = 13) -> DataFrame:
    """What is left of every document (doc_id, text) without passages of earlier ones.

    A word goes if it lies in ``window`` consecutive words that also stand in a
    document with a smaller doc_id. Returns doc_id, n_words, n_removed and
    kept_sha256, the digest of the kept words joined by spaces. Null texts have
    no words. Rows that share a doc_id don't count as earlier than each other;
    those without one come last.
    """
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sifted = stored(_sifted(documents, window), "repeats-sifted")
    open_texts = sifted.filter("seeds is not null")
    stretches = (
        _passages(open_texts, window, shards).groupBy("shard").applyInArrow(_stretches(window), STRETCHES)
        .groupBy("text_id").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, body, stretches in zip(batch.column(0), _unpacked(batch.column(1)), batch.column(2)):
                words = body.as_py().split()
                kept = np.ones(len(words), bool)
                for s in stretches.as_py() or ():
                    kept[s["low"] : s["high"]] = False
                rows.append((doc_id.as_py(), len(words), int((~kept).sum()), _digest(list(compress(words, kept)))))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.string()))],
                                  [f.split()[0] for f in KEPT.split(", ")])

    searched = open_texts.select("doc_id", "text_id", "body").join(stretches, "text_id", "left").select(
        "doc_id", "body", "stretches").mapInArrow(keep, KEPT)
    return sifted.filter("seeds is null").select("doc_id", "n_words", "n_removed", "kept_sha256").union(searched)
