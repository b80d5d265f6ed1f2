"""A compressed full-text index over word codes, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


class BitRank:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        packed = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)])
        self.words = packed.view(np.uint64)
        counts = np.bitwise_count(self.words)
        self.before = (np.cumsum(counts, dtype=np.int64) - counts).astype(np.int32 if len(bits) < 1 << 31 else np.int64)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts any symbol in any prefix of a sequence, one bit vector for each bit of the symbols.

    The nodes of a level lie side by side, so a level is one vector.
    """

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.levels, self.zeros = [], []
        for level in range(self.bits - 1, -1, -1):
            ones = (symbols >> level & 1).astype(bool)
            self.levels.append(BitRank(ones))
            self.zeros.append(len(symbols) - int(ones.sum()))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        new = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.start = np.zeros(1 << self.bits, np.int64)  # of each symbol's run below the last level
        self.start[symbols[new]] = new

    def count(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each symbol occurs before ``low`` and before ``high``."""
        start = self.start[symbol]
        for i, (level, zeros) in enumerate(zip(self.levels, self.zeros)):
            one = (symbol >> (self.bits - 1 - i) & 1).astype(bool)
            a, b = level.ones(low), level.ones(high)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return low - start, high - start


class WordIndex:
    """Finds runs of ``depth`` words at most in texts given as codes from 1 up.

    Suffixes are sorted by their first ``depth`` words only: enough for
    patterns no longer than that. Every text has an owner.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, owners: np.ndarray, depth: int):
        """``starts`` has where each text begins in ``codes``, and the end."""
        self.depth = depth
        lengths = np.diff(starts)
        text = np.insert(codes, starts[1:], 0)  # a text ends with 0, which is in no pattern
        ranks, known = text, 1
        groups = None
        while known < depth:
            step = min(known, depth - known)
            later = np.concatenate([ranks[step:], np.zeros(min(step, len(ranks)), ranks.dtype)])
            ranks, known = np.unique(ranks * (int(ranks.max(initial=0)) + 1) + later, return_inverse=True)[1], known + step
            if known == depth - 1:
                groups = ranks
        order = np.argsort(ranks, kind="stable")
        if groups is None:  # the ranks of one word less, from those of the whole depth and the words
            groups = self._shorter(text, order, ranks)
        self.tree = WaveletTree(text[order - 1])
        self.before = np.searchsorted(text[order], np.arange(int(text.max(initial=0)) + 2))
        runs = np.flatnonzero(np.diff(ranks[order], prepend=-1))
        self.earliest = np.repeat(np.minimum.reduceat(np.repeat(owners, lengths + 1)[order], runs),
                                  np.diff(np.append(runs, len(order))))
        runs = np.flatnonzero(np.diff(groups[order], prepend=-1))
        sizes = np.diff(np.append(runs, len(order)))
        self.low, self.high = np.repeat(runs, sizes), np.repeat(runs + sizes, sizes)

    def _shorter(self, text: np.ndarray, order: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Ranks of the suffixes by one word less than ``depth``."""
        padded = np.concatenate([text, np.zeros(self.depth, text.dtype)])
        new = np.zeros(len(order), bool)
        new[:1] = True
        for k in range(self.depth - 1):
            new[1:] |= padded[order[1:] + k] != padded[order[:-1] + k]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(new)
        return out

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search: the suffixes that begin with ``code`` and then as those in ``low:high``."""
        a, b = self.tree.count(code, low, high)
        return self.before[code] + a, self.before[code] + b

    def earliest_owners(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For every word of the streamed texts, the smallest owner of the ``depth`` words from there.

        All texts are read from their ends, in step. Once a match has full
        length it drops its last word before it takes the next one in front.
        Where fewer words are left, or none match, the result is the largest integer.
        """
        out = np.full(len(codes), np.iinfo(np.int64).max)
        at = starts[1:] - 1
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.low))
        length = np.zeros(len(at), np.int64)
        live = np.flatnonzero(at >= starts[:-1])
        while len(live):
            full = live[length[live] == self.depth]
            low[full], high[full] = self.low[low[full]], self.high[low[full]]
            length[full] -= 1
            low[live], high[live] = self.extend(codes[at[live]], low[live], high[live])
            length[live] += 1
            found = low[live] < high[live]
            lost = live[~found]  # start again before this word
            low[lost], high[lost], length[lost] = 0, len(self.low), 0
            whole = live[length[live] == self.depth]
            out[at[whole]] = self.earliest[low[whole]]
            at[live] -= 1
            live = live[at[live] >= starts[live]]
        return out
