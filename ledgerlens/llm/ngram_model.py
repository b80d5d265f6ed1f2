"""Score texts with a word trigram model whose n-grams lie in Elias-Fano tries.

Documents are tokenised once into blocks of bounded size. Every block asks the
shards of the corpus's n-gram counts for those n-grams that its own documents
hold, once each however often they occur, so no n-gram and no shard is hot.
With the answers it builds a trie of those that training has: words, pairs and
triples, monotone pointers to the successors of each, and quantised smoothed
probabilities, in memory-mapped arrays. Tokens are looked up among the
successors of the two words before them, else of one, else by themselves.
"""

from __future__ import annotations

import secrets
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored
from ledgerlens.llm.words import hash_chunks, mix

#: Tokens in a block, unless one text has more.
BLOCK_TOKENS = 500_000
#: Tokens of the corpus for each shard of its n-gram counts, so that none outgrows a task.
SHARD_TOKENS = 400_000
#: Weight, in tokens, of the shorter context's probability in that of a longer one.
BACKOFF_WEIGHT = 200.0
#: log10 probabilities are kept in steps of this size, in two bytes: down to -65.
#: With 64-bit counts none is below -37, so the size of the corpus doesn't matter.
STEP = 0.001
#: Tokens looked up at once.
AT_ONCE = 1 << 16

#: Bits that tell longer n-grams of a shard apart: of the million or so it has, one in a million shares its
#: count with another. Words keep all 64 bits, so their counts are exact.
PRINT_BITS = 40
WIDTHS = {1: 8, 2: PRINT_BITS // 8, 3: PRINT_BITS // 8}

_END = np.uint64(0x5EED)
_PAIR = np.uint64(0x9E3779B97F4A7C15)

BLOCKS = "block long, tokens long, doc_id array<long>, held_out array<boolean>, lengths binary, codes binary, words binary"
REQUESTS = "shard int, block long, size int, keys binary, counts binary"
ANSWERS = "shard int, block long, size int, totals binary, tokens long, words long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray, width: int | None = None) -> bytes:
    """Numbers in compressed form: all their first bytes, then all their second ones, ..., ``width`` in all."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize)[:, :width]
    return zstandard.compress(planes.T.tobytes(), 1)


def _unpacked(data: bytes, kind: type, width: int | None = None) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width or size, -1)
    out = np.zeros((planes.shape[1], size), np.uint8)
    out[:, : width or size] = planes.T
    return out.view(kind).reshape(-1)


def _steps_of(ascending: np.ndarray) -> np.ndarray:
    """The steps between sorted numbers, which are smaller."""
    return np.diff(ascending, prepend=np.zeros(1, ascending.dtype))


class MonotonePointers:
    """A non-decreasing sequence in Elias-Fano form: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray):
        n, top = len(values), int(values[-1]) if len(values) else 0
        self.shift = max(0, (top // max(n, 1)).bit_length() - 1)
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if self.shift <= 8 * t().itemsize)
        self.low = (values & ((1 << self.shift) - 1)).astype(width)
        bits = np.zeros((top >> self.shift) + n + 1, np.uint8)
        bits[(values >> self.shift) + np.arange(n)] = 1
        self.high = np.packbits(bits, bitorder="little")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)])

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, i, side="right") - 1
        at = byte * 8 + _NTH_BIT[self.high[byte], i - self.before[byte]]
        return (at - i) << self.shift | self.low[i].astype(np.int64)


def _nth_bits() -> np.ndarray:
    """The place of each set bit of every byte."""
    table = np.zeros((256, 8), np.int64)
    for byte in range(256):
        places = [k for k in range(8) if byte >> k & 1]
        table[byte, : len(places)] = places
    return table


_NTH_BIT = _nth_bits()


def _mapped(values: np.ndarray) -> np.ndarray:
    """``values`` in a mapped file without a name, which goes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        out = np.memmap(file, values.dtype, "w+", shape=values.shape)
    out[:] = values
    return out


def _quantised(logs: np.ndarray) -> np.ndarray:
    return _mapped(np.rint(-logs / STEP).astype(np.uint16))


class _Level:
    """N-grams of one length below those one shorter, sorted by parent and last word."""

    def __init__(self, parents: int, parent: np.ndarray, word: np.ndarray, logs: np.ndarray):
        self.pointers = MonotonePointers(np.searchsorted(parent, np.arange(parents + 1)))
        self.words, self.logs = _mapped(word.astype(np.uint32)), _quantised(logs)

    def find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Places of n-grams; -1 for those that aren't there, or whose parent is -1."""
        out = np.full(len(word), -1)
        if len(self.words):
            for i in range(0, len(word), AT_ONCE):  # the search needs many times its input's memory
                out[i : i + AT_ONCE] = self._find(parent[i : i + AT_ONCE], word[i : i + AT_ONCE])
        return out

    def _find(self, parent: np.ndarray, word: np.ndarray) -> np.ndarray:
        known = np.maximum(parent, 0)
        low, end = self.pointers[known], self.pointers[known + 1]
        high = end.copy()
        while (open_ := low < high).any():  # the first successor that isn't less
            mid = (low + high) // 2
            less = open_ & (self.words[np.minimum(mid, len(self.words) - 1)] < word)
            low = np.where(less, mid + 1, low)
            high = np.where(open_ & ~less, mid, high)
        found = (parent >= 0) & (low < end) & (self.words[np.minimum(low, len(self.words) - 1)] == word)
        return np.where(found, low, -1)


class Trie:
    """Words, pairs and triples that occur in training, with quantised log10 probabilities."""

    def __init__(self, share: np.ndarray, single: np.ndarray, pairs: np.ndarray, pair: np.ndarray,
                 triples: np.ndarray, triple: np.ndarray):
        """Probabilities and counts of words, then n-grams and their counts.

        ``pairs`` are first * words + second, ``triples`` place in ``pairs`` * words + third; both sorted.
        """
        n = max(len(share), 1)
        first, second = np.divmod(pairs, n)
        smooth = (pair + BACKOFF_WEIGHT * share[second]) / (single[first] + BACKOFF_WEIGHT)
        seen = pair > 0
        self.unigrams = _quantised(np.log10(share))
        self.pairs = _Level(len(share), first[seen], second[seen], np.log10(smooth[seen]))
        known = triple > 0  # so are their pairs
        above, third = np.divmod(triples[known], n)
        tail = second[above] * n + third
        shorter = smooth[np.searchsorted(pairs, tail)]
        logs = np.log10((triple[known] + BACKOFF_WEIGHT * shorter) / (pair[above] + BACKOFF_WEIGHT))
        self.triples = _Level(int(seen.sum()), (np.cumsum(seen) - 1)[above], third, logs)
        # What is left to the shorter context when a successor isn't there.
        self.after_word, self.after_pair = (
            _quantised(np.log10(BACKOFF_WEIGHT / (c + BACKOFF_WEIGHT))) for c in (single, pair[seen]))

    def log10(self, words: np.ndarray, previous: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log10 probability of each word after ``previous`` and, but at ``starts``, the word before that."""
        at = self.pairs.find(previous, words)
        steps = self.after_word[previous].astype(np.int64) + self.unigrams[words]
        steps[at >= 0] = self.pairs.logs[at[at >= 0]]
        above = np.concatenate([[-1], at[:-1]])
        above[starts] = -1
        steps[above >= 0] += self.after_pair[above[above >= 0]]
        at = self.triples.find(above, words)
        steps[at >= 0] = self.triples.logs[at[at >= 0]]
        return -STEP * steps


def _blocks(documents: DataFrame) -> DataFrame:
    """Documents as word codes, many to a row. A closing token follows every text."""

    def row(parts: list[tuple]) -> pa.RecordBatch:
        ids, held, lengths, hashes = (np.concatenate(p) if i > 1 else sum(p, []) for i, p in enumerate(zip(*parts)))
        words, codes = np.unique(hashes, return_inverse=True)
        return pa.record_batch([
            pa.array([secrets.randbits(62)], pa.int64()), pa.array([len(codes)], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
            pa.array([held], pa.list_(pa.bool_())), *(pa.array([_packed(x)], pa.binary()) for x in (
                lengths.astype(np.int64), codes.astype(np.int32), _steps_of(words))),
        ], [f.split()[0] for f in BLOCKS.split(", ")])

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple] = []
        tokens = 0
        for batch in batches:
            ids, held = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, words in hash_chunks(batch.column(2), lower=True):
                hashes = np.insert(words.hashes, words.starts[1:], _END)
                n = len(words.starts) - 1
                parts.append((ids[first : first + n], held[first : first + n], words.lengths() + 1, hashes))
                tokens += len(hashes)
                if tokens >= BLOCK_TOKENS:
                    yield row(parts)
                    parts, tokens = [], 0
        if parts:
            yield row(parts)

    return documents.mapInArrow(tokenise, BLOCKS)


class _Block:
    """The n-grams of a block, in an order that request and answer share."""

    def __init__(self, held_out: list[bool], lengths: bytes, codes: bytes, words: bytes):
        self.held_out = np.array(held_out, bool)
        self.lengths = _unpacked(lengths, np.int64)
        self.codes = _unpacked(codes, np.int32).astype(np.int64)
        self.words = np.cumsum(_unpacked(words, np.uint64), dtype=np.uint64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        end = int(np.searchsorted(self.words, _END))
        self.previous = np.concatenate([[end], self.codes[:-1]])  # what closes a text also opens the next
        self.previous[self.starts] = end
        self.pairs, self.pair_codes = np.unique(self.previous * len(self.words) + self.codes, return_inverse=True)
        self.train = np.repeat(~self.held_out, self.lengths)
        # A text's first word has no more context than its pair. Sorted in place: there are many triples.
        triples = np.concatenate([[0], self.pair_codes[:-1]])
        triples *= len(self.words)
        triples += self.codes
        triples *= 2
        triples += self.train
        triples = np.delete(triples, self.starts)
        triples.sort()
        train = (triples & 1).astype(bool)
        triples >>= 1
        first = np.flatnonzero(np.diff(triples, prepend=-1))
        self.triples = triples[first]
        self.triple_counts = np.add.reduceat(train, first, dtype=np.int64) if len(first) else first

    def keys(self) -> Iterator[np.ndarray]:
        """Hashes of the distinct words, then pairs, then triples."""
        yield self.words
        first, second = np.divmod(self.pairs, len(self.words))
        pairs = mix(self.words[first] * _PAIR + self.words[second])
        yield pairs
        above, third = np.divmod(self.triples, len(self.words))
        yield mix(pairs[above] * _PAIR + self.words[third])

    def counts(self) -> list[np.ndarray]:
        """How often the words, pairs and triples occur in training documents."""
        return [*(np.bincount(c[self.train], minlength=n) for c, n in (
            (self.codes, len(self.words)), (self.pair_codes, len(self.pairs)))), self.triple_counts]


def _dealt(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts ``keys``, and where each shard's range of them begins and ends in it.

    There are a power of two ``shards``: a key's first bits tell its own.
    """
    order = np.argsort(keys, kind="stable")
    edges = np.arange(1, shards, dtype=np.uint64) << np.uint64(65 - shards.bit_length())
    return order, np.concatenate([[0], np.searchsorted(keys[order], edges), [len(keys)]])


def _prints(keys: np.ndarray, shards: int) -> np.ndarray:
    """The bits of keys that follow their shard's: as many as tell a shard's n-grams apart, whatever the corpus."""
    return (keys << np.uint64(shards.bit_length() - 1)) >> np.uint64(64 - PRINT_BITS)


def _narrow(counts: np.ndarray) -> bytes:
    """Counts in compressed form, in one byte each if they fit, else in eight; the first byte tells."""
    kind = np.uint8 if counts.max(initial=0) < 256 else np.uint64
    return bytes([np.dtype(kind).itemsize]) + zstandard.compress(counts.astype(kind).tobytes(), 1)


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data[1:]), np.uint8 if data[0] == 1 else np.uint64).astype(np.int64)


def _requests(blocks: DataFrame, shards: int) -> DataFrame:
    names = [f.split()[0] for f in REQUESTS.split(", ")]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block_id, *rest = (c[i].as_py() for c in batch.columns)
                block = _Block(*rest)
                for size, (keys, counts) in enumerate(zip(block.keys(), block.counts()), 1):
                    order, ends = _dealt(keys, shards)
                    keys, counts = keys[order] if size == 1 else _prints(keys[order], shards), counts[order]
                    parts = [(s, slice(ends[s], ends[s + 1])) for s in range(shards) if ends[s] < ends[s + 1]]
                    rows = [(s, block_id, size, _packed(_steps_of(keys[mine]), WIDTHS[size]), _narrow(counts[mine])) for s, mine in parts]
                    types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return blocks.select("block", "held_out", "lengths", "codes", "words").mapInArrow(ask, REQUESTS)


def _answer(rows: pa.Table) -> pa.Table:
    """Totals over all blocks of one shard's keys, for each request in its order."""
    out = {name.split()[0]: [] for name in ANSWERS.split(", ")}
    for size in (1, 2, 3):
        asked = rows.filter(pc.equal(rows["size"], size)).to_pylist()
        if not asked:
            continue
        parts = [np.cumsum(_unpacked(r["keys"], np.uint64, WIDTHS[size]), dtype=np.uint64) for r in asked]
        ends = np.cumsum([len(k) for k in parts])
        keys = np.concatenate(parts)
        order = np.argsort(keys, kind="stable")  # a merge: each part is sorted
        keys = keys[order]
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        totals = np.add.reduceat(np.concatenate([_wide(r["counts"]) for r in asked])[order], np.flatnonzero(new))
        told = np.empty(len(keys), np.int64)
        told[order] = totals[np.cumsum(new) - 1]
        for i, (r, part) in enumerate(zip(asked, np.split(told, ends[:-1]))):
            once = i == 0 and size == 1  # the shard's share of the corpus's figures
            out["shard"].append(r["shard"])
            out["block"].append(r["block"])
            out["size"].append(size)
            out["totals"].append(_narrow(part))
            out["tokens"].append(int(totals.sum()) if once else 0)
            out["words"].append(int((totals > 0).sum()) if once else 0)
    types = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64())
    return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), types)})


def score_documents(documents: DataFrame) -> DataFrame:
    """Log10 probability of every text (doc_id, held_out, text), and a unigram baseline.

    Rows with held_out do not train the model. A null text is an empty one,
    whose only token is the closing one. Returns doc_id, held_out, n_tokens,
    n_known (tokens that training has), train_tokens, base_score and score.
    """
    spark = documents.sparkSession
    blocks = stored(_blocks(documents.select(
        F.col("doc_id").cast("long"), F.coalesce("held_out", F.lit(False)), "text")), "word-blocks")
    # Several for each task, so that tasks get about the same.
    corpus = blocks.agg(F.sum("tokens")).first()[0] or 0
    least = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), corpus // SHARD_TOKENS)
    shards = 1 << (least - 1).bit_length()
    answers = stored(_requests(blocks, shards).groupBy("shard").applyInArrow(_answer, ANSWERS), "ngram-counts")
    tokens, words = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("words")).first())

    def score(own: pa.Table, told: pa.Table) -> pa.Table:
        row = own.to_pylist()[0]
        block = _Block(row["held_out"], row["lengths"], row["codes"], row["words"])
        totals = []
        for size, keys in enumerate(block.keys(), 1):
            places, ends = _dealt(keys, shards)
            total = np.zeros(len(keys), np.int64)
            for r in told.filter(pc.equal(told["size"], size)).to_pylist():
                total[places[ends[r["shard"]] : ends[r["shard"] + 1]]] = _wide(r["totals"])
            totals.append(total)
        single, pair, triple = totals
        share = (single + 0.5) / (tokens + 0.5 * (words + 1))
        base = np.log10(share)
        trie = Trie(share, single, block.pairs, pair, block.triples, triple)
        logs = trie.log10(block.codes, block.previous, block.starts)
        n = len(block.lengths)
        return pa.table({
            "doc_id": pa.array(row["doc_id"], pa.int64()),
            "held_out": pa.array(row["held_out"], pa.bool_()),
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat((single > 0)[block.codes].astype(np.int64), block.starts),
            "train_tokens": np.full(n, tokens, np.int64),
            "base_score": np.add.reduceat(base[block.codes], block.starts),
            "score": np.add.reduceat(logs, block.starts),
        })

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, SCORES)
