"""Find benchmark items in documents, allowing a share of edited characters.

An item with a budget of e edits is cut into e + 1 pieces. However e edits
fall, one piece stays whole, so every occurrence contains an exact piece. One
automaton finds all pieces in a pass over the text, and the stretch around a
hit is verified by Myers's bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 20
#: Characters of benchmark text searched for in one pass.
BLOCK_CHARS = 20_000_000

LEAKS = "doc_id long, item_id long, start long, end long, edits long"
_LOWER = {c: c + 32 for c in range(65, 91)}


def folded(text: str) -> str:
    """``text`` with A-Z in lower case: positions stay the same."""
    return text.lower() if text.isascii() else text.translate(_LOWER)


def best_end(item: str, text: str) -> tuple[int, int]:
    """Least edits between ``item`` and any substring of ``text``, and where the first such one ends."""
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, edits = full, 0, len(item)
    best, end = edits, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = same | minus
        same |= (((same & plus) + plus) ^ plus)
        up = minus | ~(same | plus) & full
        down = plus & same
        edits += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus = down | ~(across | up) & full
        minus = up & across
        if edits < best:
            best, end = edits, at
    return best, end


class Matcher:
    """Finds the items (id, text) in texts. Null and blank items match nothing."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [(i, folded(t)) for i, t in items if t and t.strip()]
        self.automaton = None

    def _built(self):
        if self.automaton is None:
            import ahocorasick

            pieces: dict[str, list[tuple[int, int]]] = {}
            for k, (_, item) in enumerate(self.items):
                parts = len(item) // CHARS_PER_EDIT + 1
                cuts = [len(item) * p // parts for p in range(parts + 1)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces.setdefault(item[a:b], []).append((k, a))
            self.automaton = ahocorasick.Automaton()
            for piece, places in pieces.items():
                self.automaton.add_word(piece, (len(piece), places))
            self.automaton.make_automaton()
        return self.automaton

    def __getstate__(self) -> dict:
        return {"items": self.items, "automaton": None}

    def find(self, text: str | None) -> dict[int, tuple[int, int, int]]:
        """Start, end and edits of each item's closest occurrence in ``text``, by item id."""
        if not text or not self.items:
            return {}
        text = folded(text)
        found: dict[int, tuple[int, int, int]] = {}
        tried: dict[int, int] = {}
        for last, (size, places) in self._built().iter(text):
            for k, offset in places:
                item_id, item = self.items[k]
                budget = len(item) // CHARS_PER_EDIT
                at = last + 1 - size - offset
                # Pieces of one occurrence begin it at about the same place: one look is enough.
                if found.get(item_id, (0, 0, 1))[2] == 0 or abs(tried.get(k, -(10**9)) - at) == 0:
                    continue
                tried[k] = at
                low = max(0, at - budget)
                edits, end = best_end(item, text[low : at + len(item) + budget])
                if edits <= budget and edits < found.get(item_id, (0, 0, budget + 1))[2]:
                    back, start = best_end(item[::-1], text[low : low + end][::-1])
                    found[item_id] = (low + end - start, low + end, edits)
        return found


def matchers(benchmark: DataFrame) -> Iterator[Matcher]:
    """The benchmark (item_id, text) in blocks of bounded size."""
    block, chars = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item_id, text))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield Matcher(block)
            block, chars = [], 0
    yield Matcher(block)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, start and end of the closest occurrence (code
    points) and its edits. Clean documents have no row. Null texts hold nothing.
    """
    out = None
    for matcher in matchers(benchmark):

        def search(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    (doc_id, item_id, *span)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for item_id, span in sorted(matcher.find(text.as_py()).items(), key=str)
                ]
                names = ["doc_id", "item_id", "start", "end", "edits"]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, LEAKS)
        out = found if out is None else out.union(found)
    return out


def drop_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    at = documents.columns.index("text")
    for matcher in matchers(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], matcher: Matcher = matcher) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(x.as_py()) for x in batch.column(at)], pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
