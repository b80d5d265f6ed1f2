"""Hash the words of whole text columns with numpy, without a Python object per word.

Words are runs of anything but ASCII white space. Each gets a 64-bit hash of
its UTF-8 bytes: a polynomial over randomly drawn byte values, mixed at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer text is hashed on its own, piece by piece.
CHUNK_BYTES = 1_000_000

_FACTOR = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_INVERSE = pow(_FACTOR, -1, 1 << 64)


_known: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; those for texts of usual size are kept."""
    if n > len(_known.get(base, ())):
        out = np.full(max(n, CHUNK_BYTES), base, np.uint64)
        out[0] = 1
        out = np.cumprod(out, dtype=np.uint64)
        if n > CHUNK_BYTES:
            return out
        _known[base] = out
    return _known[base][:n]


@dataclass
class Words:
    """Word hashes of some texts; those of text ``i`` lie in ``starts[i]:starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.starts) - 1), self.lengths())

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``n`` words from each word on, and whether one text holds them all."""
        count = len(self.hashes)
        out = np.zeros(count, np.uint64)
        if count >= n:
            total = np.zeros(count - n + 1, np.uint64)
            for k in range(n):
                total = total * np.uint64(_FACTOR) + self.hashes[k : count - n + 1 + k]
            out[: count - n + 1] = mix(total)
        left = np.repeat(self.starts[1:], self.lengths()) - np.arange(count)
        return out, left >= n


def hash_chunks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words of consecutive texts in chunks of bounded size, each with its first text's index.

    Null texts have no words. ``lower`` folds A-Z first.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        some, edges = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        yield first, _hash(some, edges, lower) if len(some) <= CHUNK_BYTES else _hash_long(some, lower)
        first = last


def _hash_long(data: np.ndarray, lower: bool) -> Words:
    """One text, cut between words: hashing takes many times its input's memory."""
    hashes, start = [], 0
    while start < len(data):
        end = start + CHUNK_BYTES
        while end < len(data) and not (space := _SPACE[data[end : end + CHUNK_BYTES]]).any():
            end += CHUNK_BYTES
        end = end + int(space.argmax()) if end < len(data) else len(data)
        hashes.append(_hash(data[start:end], np.array([0, end - start]), lower).hashes)
        start = end
    whole = np.concatenate(hashes)
    return Words(whole, np.array([0, len(whole)]))


def _hash(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    if not len(data):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[offsets] = True
    before = np.concatenate([[True], space[:-1]]) | edge[:-1]
    after = np.concatenate([space[1:], [True]]) | edge[1:]
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    values = _VALUES[_LOWER[data] if lower else data]
    values *= _powers(_FACTOR, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return Words(mix(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))
