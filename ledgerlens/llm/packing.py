"""Pack tokenised documents into training sequences by cutting-stock patterns.

A pattern says how many pieces of each length class share a sequence. Patterns
come from a linear program over the histogram of lengths: a knapsack over the
program's prices finds the next pattern worth adding, until none is. Rounded
down, the solution fills almost every sequence; the few pieces left over are
packed largest first. Each piece then finds its sequence from its rank within
its length class. Only the histogram reaches the driver.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored, with_place

#: Lengths are rounded up to a multiple of this for the program.
CLASS_WIDTH = 16
#: The program stops when its cost is proven to be within this share of the least.
GAP = 1e-3
#: Appended to every document.
END_ID = 1
#: The split pattern of the vocabulary, as its publisher states it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(text: str | None, vocabulary: str) -> np.ndarray:
    """Ids of ``text`` and the closing id; no text is an empty one."""
    encoding = _encoding(vocabulary)
    allowed = {SPECIAL} if text and SPECIAL in text else set()
    ids = encoding.encode(text or "", allowed_special=allowed, disallowed_special=())
    return np.array([*ids, END_ID], dtype="<u4")


def cut_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, with their place in the document and a checksum."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(text.as_py(), vocabulary)
                for at in range(0, len(ids), capacity):
                    piece = ids[at : at + capacity]
                    rows.append((doc_id, at, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_patterns(demand: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern, for ``demand[i]`` pieces of size i + 1.

    A sequence has room for ``len(demand)`` units. The patterns cover the
    demand exactly.
    """
    room = len(demand)
    sizes = np.flatnonzero(demand) + 1
    if not len(sizes):
        return []
    wanted = demand[sizes - 1].astype(float)
    # One pattern of equal pieces for each size is a first solution.
    patterns = np.diag(room // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = inverse @ wanted
    while True:
        prices = inverse.sum(axis=0)
        pattern = _dearest(prices, sizes, room)
        if pattern @ prices <= 1 + GAP:  # no solution costs less than this one's cost over that worth
            break
        change = inverse @ pattern
        ratio = np.full(len(sizes), np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        out = int(np.argmin(ratio))
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    times = np.floor(used + 1e-6).astype(np.int64)
    left = wanted.astype(np.int64) - patterns.astype(np.int64) @ times
    for i in np.flatnonzero(left < 0):  # from rounding a solution that was whole but for an error
        over = np.flatnonzero((patterns[i] > 0) & (times > 0))[0]
        times[over] -= 1
        left += patterns[:, over].astype(np.int64)
    whole = [(int(n), p.astype(np.int64)) for n, p in zip(times, patterns.T) if n]
    while left.any():
        fill, free = np.zeros(len(sizes), np.int64), room
        for i in np.flatnonzero(left)[::-1]:
            fill[i] = min(left[i], free // sizes[i])
            free -= fill[i] * sizes[i]
        n = int((left[fill > 0] // fill[fill > 0]).min())
        whole.append((n, fill))
        left -= n * fill
    full = []
    for n, p in whole:
        by_size = np.zeros(room, np.int64)
        by_size[sizes - 1] = p
        full.append((n, by_size))
    return full


def _dearest(prices: np.ndarray, sizes: np.ndarray, room: int) -> np.ndarray:
    """The pattern worth most at ``prices``: a knapsack in which pieces may repeat."""
    worth, last = np.zeros(room + 1), np.full(room + 1, -1)
    for free in range(1, room + 1):
        fits = int(np.searchsorted(sizes, free, side="right"))
        worth[free] = worth[free - 1]
        if fits:
            options = worth[free - sizes[:fits]] + prices[:fits]
            i = int(np.argmax(options))
            if options[i] > worth[free] + 1e-12:
                worth[free], last[free] = options[i], i
    pattern, free = np.zeros(len(sizes)), room
    while free > 0:
        if last[free] < 0:
            free -= 1
        else:
            pattern[last[free]] += 1
            free -= sizes[last[free]]
    return pattern


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048) -> DataFrame:
    """The piece, sequence and offset of every token of every document (doc_id, text).

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.
    Documents longer than ``capacity`` are cut at its multiples; a null text is
    an empty document, which still has its closing id. ``vocabulary`` is a rank
    file; by default the byte-level BPE in the folder TOKENIZER_DIR names.
    ``capacity`` is a multiple of ``CLASS_WIDTH``.
    """
    spark = documents.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(cut_documents(documents, vocabulary, capacity), "token-pieces")
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / CLASS_WIDTH).cast("int"))
    demand = np.zeros(capacity // CLASS_WIDTH, np.int64)
    for size, n in pieces.groupBy("size").count().collect():  # as many rows as classes at most
        demand[size - 1] = n
    first = 0
    ranks = np.zeros(len(demand), np.int64)
    shelves = []
    for times, pattern in best_patterns(demand):
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            shelves.append((int(i) + 1, int(ranks[i]), int(ranks[i]) + times * each, each, first))
            ranks[i] += times * each
        first += times
    shelf = spark.createDataFrame(shelves, "size int, low long, high long, each long, first long")
    ranked = with_place(pieces, "size", ["doc_id", "start", "ids_crc32"], "rank").alias("p")
    placed = ranked.join(
        F.broadcast(shelf.alias("s")),
        (F.col("p.size") == F.col("s.size")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    ).withColumn("sequence_id", F.expr("first + (rank - low) div each"))
    before = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "doc_id", "start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"),
    )
