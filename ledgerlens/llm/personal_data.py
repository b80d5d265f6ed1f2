"""Find personal data: strict formats, and look-alikes by a conditional random field.

The field labels runs of words around digits and at signs from their shapes
and those of their neighbours. It learns from a small table of labelled word
sequences and adds what the strict formats miss, such as numbers with a typing
error or unusual separators.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.personal_examples import examples

KINDS = ("email", "ip", "card", "phone")
#: What a word is: none, the first word of a kind, or a later one of the same item.
TAGS = ("other", *KINDS, *(f"more_{k}" for k in KINDS))
#: Words on either side of a digit or at sign that the field sees.
CONTEXT = 3
#: Words decoded at once, unless one run has more.
AT_ONCE = 100_000
#: Longer words are split, so that every part has a shape of its own.
LONGEST_WORD = 40
FEATURES = 1 << 12

_HINT = re.compile("[0-9@]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: What lies between the signs that separate fields, such as those of a list. Where that is
#: too long, it is split between a letter or digit and another sign, or else anywhere.
_FIELD = r"""[^\x20\x09-\x0D,;:|=&?/\\"'<>\[\]{}]{1,%d}""" % LONGEST_WORD
_PART = re.compile(f"{_FIELD}(?![A-Za-z0-9])|{_FIELD}")
_MEANING = re.compile(r"[\w@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from their at signs, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", free if domain else at + 1)


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    twice = (sum(divmod(2 * int(c), 10)) for c in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of everything in a strict format, sorted."""
    spans = [(a, 0, b) for a, b in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m.groups())]
    for m in _CARD.finditer(text):
        digits = _DIGITS.sub("", m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGITS.sub("", m[0])) <= 15]
    return sorted(spans)


_SHAPE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "X" * 26 + "x" * 26 + "9" * 10)
_RUN = re.compile(r"([^9])\1+")


def _shape(word: str) -> str:
    """Letters as X and x, digits as 9; runs of anything but digits shrink to one."""
    return _RUN.sub(r"\1", word.translate(_SHAPE))


def features(words: list[str]) -> list[list[int]]:
    """Hashed features of each word; 0 is left for padding."""
    shapes = ["<", *map(_shape, words), ">"]
    out = []
    for word, before, here, after in zip(words, shapes, shapes[1:], shapes[2:]):
        digits = here.count("9")
        checked = 12 <= digits <= 19 and passes_luhn(_DIGITS.sub("", word))
        names = (f"s{here}", f"b{before}", f"a{after}", f"d{digits}", f"@{'@' in here}{here[:1]}", f"c{digits}{checked}")
        out.append([zlib.crc32(x.encode()) % (FEATURES - 1) + 1 for x in names])
    return out


@dataclass
class WordField:
    """A linear-chain conditional random field over tags of words."""

    weights: np.ndarray
    moves: np.ndarray

    @staticmethod
    def _padded(runs: list[list[list[int]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(r) for r in runs])
        ids = np.zeros((len(runs), lengths.max(), len(runs[0][0])), np.int32)
        for row, run in zip(ids, runs):
            row[: len(run)] = run
        return ids, lengths

    @classmethod
    def trained(cls, runs: list[list[list[int]]], tags: list[list[int]], rounds: int = 80) -> WordField:
        """Most likely weights for the labelled runs, kept small by a quadratic penalty."""
        k = len(TAGS)
        field = cls(np.zeros((FEATURES, k)), np.zeros((k, k)))
        field.weights[1:, 0] = 0.01  # without evidence a word is no personal data
        if not runs:
            return field
        ids, lengths = cls._padded(runs)
        n, longest, _ = ids.shape
        inside = np.arange(longest) < lengths[:, None]
        true = np.zeros((n, longest), np.int64)
        for row, run in zip(true, tags):
            row[: len(run)] = run
        hot = np.eye(k)[true] * inside[..., None]
        pairs = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
        speed_w, speed_m = np.full_like(field.weights, 1e-6), np.full_like(field.moves, 1e-6)
        for _ in range(rounds):
            scores = field.weights[ids].sum(2)
            ahead = np.empty_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, longest):
                ahead[:, t] = scores[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + field.moves, axis=1)
            back = np.zeros_like(scores)
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(field.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
                back[:, t] = np.where(inside[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(ahead[np.arange(n), lengths - 1], axis=1)
            share = np.exp(ahead + back - total[:, None, None]) * inside[..., None]
            moved = np.exp(ahead[:, :-1, :, None] + field.moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None])
            slope_m = pairs - (moved * inside[:, 1:, None, None]).sum((0, 1)) - 0.1 * field.moves
            slope_w = -0.1 * field.weights
            np.add.at(slope_w, ids, (hot - share)[:, :, None, :])
            slope_w[0] = 0
            speed_w += slope_w**2
            speed_m += slope_m**2
            field.weights += 0.5 * slope_w / np.sqrt(speed_w)
            field.moves += 0.5 * slope_m / np.sqrt(speed_m)
        return field

    def tags(self, runs: list[list[list[int]]]) -> list[np.ndarray]:
        """The likeliest tags of each run: Viterbi's algorithm over batches of similar length."""
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        while order:
            n = next((n for n in range(1, len(order)) if n * len(runs[order[n]]) >= AT_ONCE), len(order))  # all as long as the last
            batch, order = order[:n], order[n:]
            ids, lengths = self._padded([runs[i] for i in batch])
            scores = self.weights[ids].sum(2)
            best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
            ends = np.where((lengths == 1)[:, None], best, 0)
            for t in range(1, scores.shape[1]):
                options = best[:, :, None] + self.moves
                came[:, t] = options.argmax(1)
                best = options.max(1) + scores[:, t]
                ends = np.where((lengths == t + 1)[:, None], best, ends)
            for row, i in enumerate(batch):
                path = np.empty(lengths[row], int)
                path[-1] = ends[row].argmax()
                for t in range(lengths[row] - 1, 0, -1):
                    path[t - 1] = came[row, t, path[t]]
                out[i] = path
        return out


def _places(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool]]:
    """Start and end of every word, cut where ``spans`` begin and end, and whether it lies in one.

    What is left of a cut word is split into its fields, so punctuation around a span is no word.
    So are words too long to be seen whole.
    """
    edges = [0]
    for start, _, end in spans:
        if start < edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    places = []
    for i, (start, end) in enumerate(pairwise([*edges, len(text)])):
        inside = i % 2 == 1
        for m in _WORD.finditer(text, start, end):
            a, b = m.span()
            if not inside and (a == start > 0 or b == end < len(text) or b - a > LONGEST_WORD):
                places += [(*p.span(), False) for p in _PART.finditer(text, a, b) if _MEANING.search(p[0])]
            else:
                places.append((a, b, inside))
    return places


def word_runs(text: str, spans: list[tuple[int, int, int]]) -> list[list[tuple[int, int, bool]]]:
    """The words around digits and at signs, in runs: start, end, and whether in one of ``spans``."""
    places = _places(text, spans)
    runs: list[list[tuple[int, int, bool]]] = []
    end = 0
    for i, (a, b, _) in enumerate(places):
        if _HINT.search(text, a, b):
            first = max(end, i - CONTEXT)
            if not runs or first > end:
                runs.append([])
            last = min(len(places), i + CONTEXT + 1)
            runs[-1] += places[first:last]
            end = max(end, last)
    return [r for r in runs if r]


def labelled_words() -> tuple[list[list[str]], list[list[int]]]:
    """Words and tags of the examples, cut into runs as those of documents are."""
    words, tags = [], []
    for text, spans in examples():
        for run in word_runs(text, strict_spans(text)):
            words.append([text[a:b] for a, b, _ in run])
            tags.append([next((TAGS.index(k if a <= s else f"more_{k}") for s, k, e in spans if s < b and a < e), 0) for a, b, _ in run])
    return words, tags


def find_personal_data(documents: DataFrame, labelled: tuple[list[list[str]], list[list[int]]] | None = None) -> DataFrame:
    """Personal data of every document (doc_id, text).

    Returns doc_id, the number of spans in each strict format, base_sha256 (a
    digest of those) and spans: ``kind:start:end`` of all, in code points, with
    those that only the field found as ``likely_...``. Null texts have none.
    ``labelled`` holds word sequences and their places in ``TAGS``, by default
    those of the examples.
    """
    words, tags = labelled or labelled_words()
    field = WordField.trained([features(w) for w in words], tags)
    names = (*KINDS, *(f"likely_{k}" for k in KINDS))

    def written(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{names[k]}:{a}:{b}" for a, k, b in spans)

    def found(texts: list[str | None]) -> list[tuple]:
        strict = [strict_spans(t) if t else [] for t in texts]
        runs = [(i, run) for i, t in enumerate(texts) if t for run in word_runs(t, strict[i])]
        more: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for (i, run), path in zip(runs, field.tags([features([texts[i][a:b] for a, b, _ in r]) for i, r in runs])):
            # Each first word begins an item, as does one whose item a strict span has cut.
            items: list[list[int]] = []
            kind = -1
            for tag, (a, b, inside) in zip(path.tolist(), run):
                last, kind = kind, -1 if inside or not tag else (tag - 1) % len(KINDS)
                if kind >= 0:
                    if tag > len(KINDS) and kind == last:
                        items[-1][2] = b
                    else:
                        items.append([a, len(KINDS) + kind, b])
            more[i] += [(a, k, b) for a, k, b in items if _HINT.search(texts[i], a, b)]
        rows = []
        for base, likely in zip(strict, more):
            counts = [sum(s[1] == k for s in base) for k in range(len(KINDS))]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + likely))))
        return rows

    columns = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    types = [pa.int64()] * 5 + [pa.string()] * 2

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0), found(batch.column(1).to_pylist())
            values = [pa.array(c, t) for c, t in zip(zip(*rows), types[1:])] if rows else [pa.array([], t) for t in types[1:]]
            yield pa.record_batch([ids, *values], columns)

    # Every kind has a digit or an at sign: other texts needn't reach Python.
    hinted = F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), hinted).mapInArrow(
        search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
