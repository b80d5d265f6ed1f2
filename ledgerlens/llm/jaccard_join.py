"""Link documents whose sets of word n-grams overlap, and group them.

Every set is put in one order, rarest n-grams first. Two sets as similar as
asked share one of the first n-grams of both, so only these prefixes meet in a
join. Length, position and a bitmap of the whole set rule out most pairs that
meet; the rest are compared exactly, each pair once. Equal sets count as one.
Pairs inside a group that is already linked are never made: the groups are the
result, and further links would not change them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.frames import stored
from ledgerlens.llm.words import Words, hash_chunks, mix

#: Buckets of the table of n-gram frequencies, whose size doesn't depend on the corpus.
BUCKETS = 1 << 18
SLICES = 16
#: 64-bit words of a set's bitmap, and of the second one that sets of this size have.
BITMAP = 16
LARGE_BITMAP, LARGE = 128, 2000
#: Orders in which neighbours in a list are tried, and the closest of them that are compared.
ORDERS, CLOSEST = 4, 3


class Sets:
    """The distinct n-grams of some texts, in each text's order of ``rank`` if given."""

    def __init__(self, words: Words, n: int, frequency: np.ndarray | None = None):
        grams, whole = words.windows(n)
        keep, owners = whole.copy(), words.owners()
        lengths = words.lengths()
        for short in range(1, n):  # shorter texts: all their words make one n-gram
            first = words.starts[:-1][lengths == short]
            if len(first):
                grams[first] = mix(words.windows(short)[0][first] + np.uint64(short))
                keep[first] = True
        grams, owners = grams[keep], owners[keep]
        order = np.lexsort((grams, owners))
        grams, owners = grams[order], owners[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
        self.grams, self.owners = grams[new], owners[new]
        if frequency is not None:
            order = np.lexsort((self.grams, frequency[self.grams % np.uint64(BUCKETS)], self.owners))
            self.grams = self.grams[order]
        self.starts = np.searchsorted(self.owners, np.arange(len(lengths) + 1))
        self.sizes = np.diff(self.starts)

    def ids(self) -> np.ndarray:
        """A hash of each set that doesn't depend on its order; 0 for empty sets."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.grams + np.uint64(1)), dtype=np.uint64)])
        ids = mix(sums[self.starts[1:]] - sums[self.starts[:-1]] + self.sizes.astype(np.uint64))
        return np.where(self.sizes > 0, ids, np.uint64(0)).view(np.int64)

    def places(self) -> np.ndarray:
        """Each n-gram's place in its set."""
        return np.arange(len(self.grams)) - self.starts[self.owners]

    def bitmaps(self) -> list[np.ndarray]:
        """Parities of the n-grams in hashed positions; large sets have a second, longer part.

        Sets differ in at least as many n-grams as either part differs in bits.
        """
        small = self._parities(np.arange(len(self.sizes)), BITMAP)
        large = np.flatnonzero(self.sizes >= LARGE)
        out = list(small)
        for i, more in zip(large, self._parities(large, LARGE_BITMAP)):
            out[i] = np.concatenate([small[i], more])
        return out

    def _parities(self, texts: np.ndarray, words: int) -> np.ndarray:
        bits = words * 64
        row = np.full(len(self.sizes), -1)
        row[texts] = np.arange(len(texts))
        mine = row[self.owners]
        where = mine * bits + (self.grams >> np.uint64(40)).astype(np.int64) % bits
        odd = np.bincount(where[mine >= 0], minlength=len(texts) * bits).astype(np.uint8) & 1
        return np.packbits(odd.reshape(-1, bits), axis=1, bitorder="little").view(np.int64)


def _frequencies(documents: DataFrame, n: int) -> np.ndarray:
    """How often n-grams of each bucket occur in the corpus; BUCKETS numbers, whatever its size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, words in hash_chunks(batch.column(0), lower=True):
                grams, whole = words.windows(n)
                total += np.bincount((grams[whole] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        parts = total.reshape(SLICES, -1)
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([p.astype(np.uint32).tobytes() for p in parts])],
                              ["slice", "counts"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in rows:
            for k, part in zip(*(c.to_pylist() for c in batch.columns)):
                totals[k] = totals.get(k, 0) + np.frombuffer(part, np.uint32).astype(np.int64)
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                              ["slice", "counts"])

    schema = "slice int, counts binary"
    parts = documents.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema)
    out = np.zeros((SLICES, BUCKETS // SLICES), np.int64)
    for k, part in parts.collect():
        out[k] += np.frombuffer(part, np.int64)
    return out.reshape(-1)


def _profiles(documents: DataFrame, n: int) -> DataFrame:
    """doc_id, text_key, size, set_id and bitmap of every document's set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words in hash_chunks(batch.column(1), lower=True):
                sets = Sets(words, n)
                yield pa.record_batch([
                    *(batch.column(i).slice(first, len(sets.sizes)) for i in (0, 2)),
                    pa.array(sets.sizes, pa.int64()), pa.array(sets.ids()), pa.array(list(sets.bitmaps()), pa.list_(pa.int64())),
                ], ["doc_id", "text_key", "size", "set_id", "bitmap"])

    # With the doc_id, the key tells rows apart that share one or have none.
    return documents.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        profile, "doc_id long, text_key long, size long, set_id long, bitmap array<long>")


def _prefixes(documents: DataFrame, n: int, percent: int, frequency: np.ndarray) -> DataFrame:
    """The rarest n-grams of every set, once for equal sets: gram, set_id, size, place and the gram before it."""

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in hash_chunks(batch.column(0), lower=True):
                sets = Sets(words, n, frequency)
                ids, places = sets.ids(), sets.places()
                _, once = np.unique(ids, return_index=True)
                least = -(-percent * sets.sizes // 100)  # a partner shares so many at least
                early = np.isin(sets.owners, once) & (places <= (sets.sizes - least)[sets.owners])
                owners = sets.owners[early]
                before = np.concatenate([np.zeros(1, np.uint64), sets.grams[:-1]])[: len(sets.grams)]
                yield pa.record_batch([
                    pa.array(sets.grams[early].view(np.int64)), pa.array(ids[owners]),
                    pa.array(sets.sizes[owners].astype(np.int32)), pa.array(places[early].astype(np.int32)),
                    pa.array(before[early].view(np.int64)),
                ], ["gram", "set_id", "size", "place", "before"])

    rows = documents.select("text").mapInArrow(prefix, "gram long, set_id long, size int, place int, before long")
    # One shuffle serves the lists too.
    return rows.repartition("gram").dropDuplicates(["gram", "set_id"])


def _may_link(percent: int) -> Column:
    """Length and position filters for prefix rows ``a`` and ``b`` with one n-gram.

    The position filter takes the n-gram for the first that both sets have, so
    they share no more than what follows it in either. Linked sets pass it at
    the n-gram that is their first, and mostly fail it at the later ones.
    """
    x, y, i, j = F.col("a.size"), F.col("b.size"), F.col("a.place"), F.col("b.place")
    most = F.least(x - i, y - j)
    return (100 * F.least(x, y) >= percent * F.greatest(x, y)) & ((100 + percent) * most >= percent * (x + y))


def _first_shared() -> Column:
    """False where the rows ``a`` and ``b`` also share the n-gram before: their sets already met there."""
    return (F.col("a.place") == 0) | (F.col("b.place") == 0) | (F.col("a.before") != F.col("b.before"))


def _brief() -> list[Column]:
    """The bitmap's first part folded to a quarter: four columns."""
    n = BITMAP // 4
    return [reduce(Column.bitwiseXOR, (F.get("bitmap", F.lit(i + k * 4)) for k in range(n))).alias(f"bits_{i}") for i in range(4)]


def _alike(percent: int) -> Column:
    """Whether the folded bitmaps of ``a`` and ``b`` allow a link."""
    apart = sum((F.bit_count(F.col(f"a.bits_{i}").bitwiseXOR(F.col(f"b.bits_{i}"))) for i in range(4)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("a.size") + F.col("b.size"))


def _likely(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose bitmaps allow a link, with the bits in which they differ."""
    for side in "ab":
        pairs = pairs.join(profiles.select(
            F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("bitmap").alias(f"bitmap_{side}")), side)

    def differing(first: int, n: int) -> Column:
        parts = (F.slice(x, first, n) for x in ("bitmap_a", "bitmap_b"))
        return F.aggregate(F.zip_with(*parts, lambda x, y: F.coalesce(F.bit_count(x.bitwiseXOR(y)), F.lit(0))),
                           F.lit(0), lambda total, bits: total + bits)

    apart = F.greatest(differing(1, BITMAP), differing(BITMAP + 1, LARGE_BITMAP))
    both = F.col("size_a") + F.col("size_b")
    return pairs.select("a", "b", apart.alias("apart"), both.alias("both")).filter(
        (100 + percent) * F.col("apart") <= (100 - percent) * F.col("both")).select("a", "b", "apart")


def _contents(documents: DataFrame, profiles: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """set_id and sorted n-grams of the ``wanted`` sets, each from one document."""
    # Stored, its size is known before the join: a short list goes to the texts, which then aren't shuffled.
    chosen = stored(wanted.join(profiles, "set_id").select("set_id", "doc_id"), "jaccard-wanted")
    rows = documents.alias("d").join(chosen.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))).select("set_id", "text")

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column(0).to_numpy()
            for first, words in hash_chunks(batch.column(1), lower=True):
                sets = Sets(words, n)
                ids = sets.ids()
                # Another text under a repeated doc_id isn't the wanted one.
                right = np.flatnonzero(ids == expected[first : first + len(ids)])
                yield pa.record_batch([
                    pa.array(ids[right]),
                    pa.array([sets.grams[sets.starts[i] : sets.starts[i + 1]].tobytes() for i in right], pa.binary()),
                ], ["set_id", "grams"])

    return rows.mapInArrow(content, "set_id long, grams binary").dropDuplicates(["set_id"])


def _ends(pairs: DataFrame) -> DataFrame:
    """set_id of every set in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()


def _verified(pairs: DataFrame, contents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are as similar as asked."""
    rows = pairs.select("a", "b")
    for side in "ab":
        rows = rows.join(contents.select(F.col("set_id").alias(side), F.col("grams").alias(f"grams_{side}")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.record_batch(batch.columns[:2], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return rows.select("a", "b", "grams_a", "grams_b").mapInArrow(compare, "a long, b long")


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (set_id, component) after joining the components that ``links`` connect."""
    ends = links
    for side in "ab":
        ends = ends.join(labels.select(F.col("set_id").alias(side), F.col("component").alias(f"of_{side}")), side)
    merged = connected_components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")).filter("a <> b"))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("into"))
    return stored(labels.join(merged, "component", "left").select(
        "set_id", F.coalesce("into", "component").alias("component")), "jaccard-labels")


def _linked(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """doc_id, text_key and size of every row, and ``first``: the least row that links lead to.

    Rows are ordered by doc_id, missing ones last, then text_key. ``first`` is
    null for texts without words.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(_profiles(documents, n), "jaccard-sets")
    profiles = stored(rows.filter("size > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("own"),
        F.first("size").alias("size"), F.first("bitmap").alias("bitmap")).withColumn("doc_id", F.col("own.doc_id")), "jaccard-profiles")
    by_gram = Window.partitionBy("gram")
    prefixes = _prefixes(documents, n, percent, _frequencies(documents, n))
    # Neighbours in every list, in several orders: enough links to join most groups, without all pairs.
    orders = [by_gram.orderBy("size", "set_id"), *(
        by_gram.orderBy(F.xxhash64("set_id", F.lit(k)), "set_id") for k in range(1, ORDERS))]
    row = F.struct("set_id", "size", "place")
    lists = prefixes.withColumn("others", F.count("*").over(by_gram)).filter("others > 1").drop("others")
    lists = stored(lists.withColumn("near", F.array_compact(F.array(*(F.lag(row).over(o) for o in orders)))), "jaccard-lists")
    neighbours = lists.select(row.alias("a"), F.explode("near").alias("b")).filter(_may_link(percent))
    pairs = neighbours.select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")).distinct()
    closest = F.slice(F.sort_array(F.collect_list(F.struct("apart", "b"))), 1, CLOSEST)
    first = stored(_likely(pairs, profiles, percent).groupBy("a").agg(closest.alias("near"))
                   .select("a", F.explode("near.b").alias("b")), "jaccard-pairs")
    contents = stored(_contents(documents, profiles, _ends(first), n), "jaccard-contents")
    labels = lists.select("set_id", F.col("set_id").alias("component")).distinct()
    labels = _relabelled(labels, _verified(first, contents, percent))

    # Then every pair that could still join two groups.
    sides = lists.drop("near").join(labels, "set_id")
    apart = by_gram.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sides = sides.withColumn("mixed", F.min("component").over(apart) != F.max("component").over(apart)).filter("mixed")
    sides = sides.drop("mixed").join(profiles.select("set_id", *_brief()), "set_id")
    crossing = sides.alias("a").join(sides.alias("b"), (F.col("a.gram") == F.col("b.gram")) & (
        F.col("a.set_id") < F.col("b.set_id")) & (F.col("a.component") != F.col("b.component"))
        & _first_shared() & _may_link(percent) & _alike(percent))
    left = crossing.select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()
    left = stored(_likely(left, profiles, percent), "jaccard-pairs")
    if not left.isEmpty():
        more = _ends(left).join(contents, "set_id", "left_anti")
        contents = contents.union(stored(_contents(documents, profiles, more, n), "jaccard-contents"))
        links = stored(_verified(left, contents, percent), "jaccard-links")
        if not links.isEmpty():
            labels = _relabelled(labels, links)

    smallest = labels.join(profiles.select("set_id", "own"), "set_id").groupBy("component").agg(F.min("own").alias("least"))
    groups = labels.join(smallest, "component").select("set_id", "least")
    alone = profiles.select("set_id", "own")
    return rows.select("doc_id", "text_key", "size", "set_id").join(alone, "set_id", "left").join(groups, "set_id", "left").select(
        "doc_id", "text_key", "size", F.coalesce("least", "own").alias("first"))


def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents (doc_id, text) linked by similar sets of word n-grams.

    Two documents link when their sets' Jaccard similarity is ``percent`` or
    more. Returns doc_id, n_shingles (the set's size) and component_id (the
    smallest doc_id that links lead to). Letters A-Z count as lower case. A
    text with fewer than ``n`` words has them all as one n-gram; one without
    words, or a null, is linked with nothing.
    """
    return _linked(documents, n, percent).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row of each linked group, that with the smallest doc_id; columns stay.

    Where doc_ids are equal or missing, the text's hash decides, and between
    rows with one text their other columns. Texts without words all stay.
    """
    linked = stored(_linked(documents, n, percent).filter("first IS NOT NULL"), "near-copies")
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    key = [F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")]

    rows = documents.select(F.struct("*").alias("row"))  # so that no column of theirs can clash
    matches = F.col("row.doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_key"))

    kept = rows.join(linked.filter(~same).select(*key).distinct(), matches, "left_anti")
    repeated = stored(linked.filter(same).groupBy(*key).count().filter("count > 1").drop("count"), "repeated-rows")
    if not repeated.isEmpty():
        once = rows.join(repeated, matches).groupBy("_id", "_key").agg(F.min_by("row", F.to_json("row")).alias("row"))
        kept = kept.join(repeated, matches, "left_anti").union(once.select("row"))
    return kept.select("row.*")
