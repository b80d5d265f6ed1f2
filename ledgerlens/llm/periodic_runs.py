"""Find stretches of text that repeat themselves, and keep one turn of each.

Texts are cut into blocks of every power of two words. A completed block waits
for itself: each appended word completes a suffix of the same size, which is
compared with the block before. Where both agree, the words between them are
one half of a square. Squares of one period that continue each other merge into
a run, which is then extended word by word to both sides.

All words of a chunk of texts are appended at once with numpy, so the work grows
with the number of words times its logarithm, whatever the texts repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import hash_chunks, mix

#: Size of the smallest blocks; shorter periods are caught by these, too.
BLOCK = 8
#: Word comparisons made at once.
AT_ONCE = 1 << 20

_JOIN = np.uint64(0x9E3779B97F4A7C15)
_EDGE = np.uint64(0xC2B2AE3D27D4EB4F)


class Runs:
    """Start, end and smallest period of the runs found so far, sorted by start, then period."""

    def __init__(self) -> None:
        self.start = self.end = self.period = np.zeros(0, np.int64)

    def add(self, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        """Add runs. One that is known with a shorter period repeats that one."""
        start, end, period = (np.concatenate(x) for x in ((self.start, start), (self.end, end), (self.period, period)))
        order = np.lexsort((period, end, start))
        start, end, period = start[order], end[order], period[order]
        new = np.ones(len(start), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        start, end, period = start[new], end[new], period[new]
        order = np.lexsort((period, start))
        self.start, self.end, self.period = start[order], end[order], period[order]

    def explain(self, block: np.ndarray, suffix: np.ndarray, size: int) -> np.ndarray:
        """Whether a known run of a much shorter period is why ``suffix`` equals ``block``.

        Inside one run that is always so. Between two runs of one period, only
        blocks as far from an end of theirs can belong to a longer square.
        """
        short = (3 * self.period <= size) & (self.end - self.start >= size)
        start, end = self.start[short], self.end[short]
        if not len(start):
            return np.zeros(len(block), bool)
        a, b = (np.searchsorted(start, x, side="right") - 1 for x in (block, suffix))
        both = (a >= 0) & (b >= 0) & (end[a] >= block + size) & (end[b] >= suffix + size)
        aligned = (end[a] - block == end[b] - suffix) | (block - start[a] == suffix - start[b])
        return both & ((a == b) | ~aligned)


def _agreeing(words: np.ndarray, at: np.ndarray, period: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, in steps of 1 or -1, equal the word a period later; up to ``most``."""
    out = np.zeros(len(at), np.int64)
    left, done, width = np.arange(len(at)), 0, 16
    while len(left) and done < most:
        width = min(width, most - done)
        still = []
        for i in range(0, len(left), max(1, AT_ONCE // width)):
            some = left[i : i + max(1, AT_ONCE // width)]
            place = at[some, None] + step * np.arange(done, done + width)
            other = place + period[some, None]
            inside = (place >= 0) & (other < len(words))
            equal = inside & (words[np.where(inside, place, 0)] == words[np.where(inside, other, 0)])
            count = np.where(equal.all(1), width, equal.argmin(1))
            out[some] += count
            still.append(some[count == width])
        left, done, width = np.concatenate(still), done + width, width * 2
    return out


def find_runs(words: np.ndarray, turns: int, least: int, longest: int) -> Runs:
    """Runs of at least ``turns`` (three or more) periods and ``least`` words.

    Equal words have equal numbers, and ``longest`` bounds a run's length.
    ``least`` must be at least three blocks.
    """
    runs = Runs()

    def merge(block: np.ndarray, suffix: np.ndarray, size: int) -> None:
        """Squares whose halves begin at ``block`` and ``suffix``, to runs."""
        period = suffix - block
        order = np.lexsort((block, period))
        block, period = block[order], period[order]
        goes_on = (period[1:] == period[:-1]) & (block[1:] == block[:-1] + size)
        first = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(block) else np.zeros(0, np.int64)
        last = np.concatenate([first[1:], [len(block)]])[: len(first)] - 1
        start, end, period = block[first], block[last] + size, period[first]
        wanted = np.maximum((turns - 1) * period, least - period)  # words that must equal the one a period later
        able = end - start + 2 * (size - 1) >= wanted
        start, end, period, wanted = start[able], end[able], period[able], wanted[able]
        # The neighbouring blocks didn't agree, so each side grows by less than a block.
        start = start - _agreeing(words, start - 1, period, -1, size)
        end = end + _agreeing(words, end, period, 1, size)
        long = end - start >= wanted
        runs.add(start[long], (end + period)[long], period[long])

    size, suffixes = 1, words
    while size < BLOCK:
        suffixes = mix(suffixes[:-size] * _JOIN + suffixes[size:]) if len(suffixes) > size else suffixes[:0]
        size *= 2
    waiting = np.repeat(suffixes[::size], size)[: len(suffixes)]
    suffix = np.flatnonzero(waiting == suffixes)
    suffix = suffix[suffix % size > 0]
    merge(suffix - suffix % size, suffix, size)
    while turns * size <= longest:
        waiting = np.repeat(suffixes[::size], size)[: max(0, len(suffixes) - size)]
        suffix = np.flatnonzero(waiting == suffixes[size:]) + size
        block = suffix - suffix % size - size
        new = ~runs.explain(block, suffix, size)
        merge(block[new], suffix[new], size)
        suffixes = mix(suffixes[:-size] * _JOIN + suffixes[size:]) if len(suffixes) > size else suffixes[:0]
        size *= 2
    return runs


def collapse_runs(documents: DataFrame, turns: int = 3, least: int = 24) -> DataFrame:
    """Runs of repeated words in every text (doc_id, text), and the text without the repeats.

    A run is a stretch of words that repeats with some period, the smallest of
    which counts, for at least ``turns`` (three or more) periods and ``least``
    (24 or more) words; no word beside it continues it. Returns doc_id, n_words,
    runs (start, length, period; in words, by start and period) and collapsed:
    the words that no run repeats, joined by spaces. The first period of a run
    stays, unless another run repeats it. A null or empty text has no words.
    Rows with one doc_id, or none, are told apart; other columns are left out.
    """
    if turns < 3 or least < 3 * BLOCK:
        raise ValueError(f"runs have at least 3 turns and {3 * BLOCK} words")
    schema = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def collapsed(text: str | None, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> str:
        words = (text or "").encode().split()
        if len(start):
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
        return b" ".join(words).decode()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_chunks(batch.column(1)):
                n = len(words.starts) - 1
                edges = mix(np.arange(n, dtype=np.uint64) + _EDGE)  # no run goes on into the next text
                joined = np.insert(words.hashes, words.starts[1:], edges)
                runs = find_runs(joined, turns, least, int(words.lengths().max(initial=0)))
                begin = words.starts + np.arange(n + 1)
                at = np.searchsorted(runs.start, begin)
                found, texts = [], []
                for i in range(n):
                    mine = slice(at[i], at[i + 1])
                    start, end, period = runs.start[mine] - begin[i], runs.end[mine] - begin[i], runs.period[mine]
                    found.append([{"start": s, "length": e - s, "period": p} for s, e, p in zip(*(
                        x.tolist() for x in (start, end, period)))])
                    texts.append(collapsed(batch.column(1)[first + i].as_py(), start, end, period))
                yield pa.record_batch([
                    batch.column(0).slice(first, n), pa.array(words.lengths()), pa.array(found, kind), pa.array(texts, pa.string()),
                ], ["doc_id", "n_words", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, schema)
