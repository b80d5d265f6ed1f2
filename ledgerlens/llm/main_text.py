"""Extract the main text of web pages with a conditional random field over their blocks.

A page is cut into its leaf blocks: paragraphs, headings, list items, cells.
A linear-chain field labels the sequence as main text or not, from the elements
around a block, the names that their classes and ids give away, and the look of
its text. It learns from labelled pages, and Viterbi's algorithm decodes many
pages at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.page_examples import MARK, labelled_pages

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html iframe label legend li main menu nav noscript ol optgroup option p "
    "pre section select summary table tbody td template textarea tfoot th thead title tr ul video audio object".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text.
CODE = frozenset(("script", "style"))

#: Pages decoded at once.
PAGES = 200

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """The text of a block, the share of it in links, and names of the elements around it."""

    text: str
    linked: float
    around: frozenset[str]


class _Reader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.number: Counter[str] = Counter()
        self.start()

    def start(self) -> None:
        self.text: list[str] = []
        self.letters = self.linked = 0
        self.around: frozenset[str] = frozenset()

    def end_block(self) -> None:
        if self.letters:
            self.blocks.append(Block(" ".join("".join(self.text).split()), self.linked / self.letters, self.around))
        self.start()

    def leave(self, tag: str) -> None:
        while self.open:
            name, _ = self.open.pop()
            self.number[name] -= 1
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            if self.number["p"]:  # a paragraph holds no other block, so it ends here
                self.leave("p")
        elif tag == "br":
            self.text.append(" ")
        if tag in EMPTY:
            return
        above = self.open[-1][1] if self.open else frozenset()
        names = {f"<{tag}>"}
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                names.update(x.lower()[:5] for x in _NAME.findall(value))  # comment, comments, commentlist
        self.open.append((tag, above if names <= above else above | names))
        self.number[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.number[tag]:
            self.leave(tag)

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] in CODE:
            return
        self.text.append(data)
        letters = len(data) - data.count(" ")
        if data.isspace():
            return
        if not self.letters:
            self.around = self.open[-1][1] if self.open else frozenset()
        self.letters += letters
        if self.number["a"]:
            self.linked += letters

    def parse_html_declaration(self, i: int) -> int:
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # a marked section of no known kind
            return self.parse_bogus_comment(i)


def page_blocks(markup: str) -> list[Block]:
    """The leaf blocks of a page in its order, with white space turned into single spaces."""
    reader = _Reader()
    reader.feed(markup)
    reader.close()
    reader.end_block()
    return reader.blocks


def _look(block: Block) -> list[str]:
    """Features of a block's text."""
    size = min(block.text.count(" ").bit_length(), 5)
    ends = block.text[-1] in ".!?:;\"'”»…"
    linked = "none" if not block.linked else "some" if block.linked < 0.5 else "most"
    return [f"size {size}", f"ends {ends}", f"linked {linked}", f"{size} {ends} {linked}", f"rights {'©' in block.text}"]


class BlockField:
    """A linear-chain conditional random field over a page's blocks: 0 for others, 1 for main text."""

    def __init__(self, pages: list[list[Block]], labels: list[list[int]], rounds: int = 200, penalty: float = 0.01):
        """The likeliest weights for the labelled pages under a quadratic penalty."""
        names = sorted({x for page in pages for b in page for x in (*b.around, *_look(b))})
        self.places = {x: i for i, x in enumerate(names)}
        self.weights, self.moves = np.zeros((len(names), 2)), np.zeros((2, 2))
        if not names:
            return
        chains = _Chains([len(p) for p in pages])
        ids, owners = self._features(pages)
        true = np.eye(2)[np.concatenate([np.array(x, int) for x in labels])]
        later = chains.later
        pairs = true[later - 1].T @ true[later]
        speeds = [np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)]
        for _ in range(rounds):
            share, moved = chains.marginals(self._scores(ids, owners, len(true)), self.moves)
            slope = np.stack([np.bincount(ids, (true - share)[owners, k], len(names)) for k in (0, 1)], 1)
            for value, change, speed in zip((self.weights, self.moves), (slope, pairs - moved), speeds):
                change = change - penalty * value
                speed += change**2
                value += 0.5 * change / np.sqrt(speed)

    def _features(self, pages: list[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
        """Places of all blocks' known features, and the block of each."""
        known: dict[frozenset[str], list[int]] = {}
        ids, counts = [], []
        for page in pages:
            for block in page:
                around = known.get(block.around)
                if around is None:
                    around = known[block.around] = [self.places[x] for x in block.around if x in self.places]
                look = [self.places[x] for x in _look(block) if x in self.places]
                ids += around
                ids += look
                counts.append(len(around) + len(look))
        return np.array(ids, int), np.repeat(np.arange(len(counts)), counts)

    def _scores(self, ids: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(owners, self.weights[ids, k], n) for k in (0, 1)], 1)

    def labels(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """The likeliest labels of every page's blocks."""
        lengths = [len(p) for p in pages]
        if not sum(lengths):
            return [np.zeros(0, int) for _ in pages]
        path = _Chains(lengths).best_path(self._scores(*self._features(pages), sum(lengths)), self.moves)
        return np.split(path, np.cumsum(lengths)[:-1])


class _Chains:
    """Sequences that lie one after the other, worked on side by side: all second places, all third ones, ..."""

    def __init__(self, lengths: list[int]):
        sizes = np.array(lengths)
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        sizes, starts = sizes[order], starts[order]
        going_on = np.searchsorted(-sizes, -np.arange(sizes.max()), side="left")
        self.steps = [starts[:m] + t for t, m in enumerate(going_on)]
        self.later = np.concatenate([np.zeros(0, int), *self.steps[1:]])
        self.last = (starts + sizes - 1)[sizes > 0]
        self.sizes = sizes[sizes > 0]

    def marginals(self, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each label's probability at each place, and the expected number of each move."""
        ahead, back = scores.copy(), np.zeros_like(scores)
        for at in self.steps[1:]:
            ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, axis=1)
        for at in self.steps[:0:-1]:
            back[at - 1] = np.logaddexp.reduce(moves + (scores[at] + back[at])[:, None, :], axis=2)
        total = np.zeros(len(scores))
        total[self.last] = np.logaddexp.reduce(ahead[self.last], axis=1)
        total = np.repeat(total[np.sort(self.last)], self.sizes[np.argsort(self.last)])
        share = np.exp(ahead + back - total[:, None])
        at = self.later
        moved = np.exp(ahead[at - 1][:, :, None] + moves + (scores + back)[at][:, None, :] - total[at, None, None])
        return share, moved.sum(0)

    def best_path(self, scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
        """Viterbi's algorithm."""
        best, came = scores.copy(), np.zeros(scores.shape, int)
        for at in self.steps[1:]:
            options = best[at - 1][:, :, None] + moves
            came[at] = options.argmax(1)
            best[at] += options.max(1)
        path = np.zeros(len(scores), int)
        path[self.last] = best[self.last].argmax(1)
        for at in self.steps[:0:-1]:
            path[at - 1] = came[at, path[at]]
        return path


def learned_field(pages: list[str] | None = None) -> BlockField:
    """A field trained on pages whose main text is marked, by default the examples."""
    blocks = [page_blocks(page) for page in (labelled_pages() if pages is None else pages)]
    labels = [[int(b.text.startswith(MARK)) for b in page] for page in blocks]
    return BlockField([[Block(b.text.replace(MARK, "") or " ", b.linked, b.around) for b in page] for page in blocks], labels)


def extract_main_text(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """The main text of every page (page_id, url, html), without what surrounds it.

    Returns page_id, url and text: the blocks that ``field`` takes for main
    text, in the page's order, with an empty line between them. Character
    references are decoded. A null or empty page, and one without main text,
    gives an empty text. Repeated rows repeat; other columns are left out.
    """
    field = field or learned_field()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), PAGES):
                part = batch.slice(at, PAGES)
                blocks = [page_blocks(markup.as_py() or "") for markup in part.column(2)]
                texts = ["\n\n".join(b.text for b, main in zip(page, labels) if main)
                         for page, labels in zip(blocks, field.labels(blocks))]
                yield pa.record_batch([*part.columns[:2], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string")
