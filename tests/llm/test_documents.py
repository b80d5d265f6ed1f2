"""Sharding, quality figures, links and repeats against plain versions of their definitions."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import jaccard_join, quality, repeats, sharding
from tests.llm.corpus import SCHEMA, lowered, made_up_documents, words


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_shards_have_gapless_slots_and_grow_only_into_the_new_one(documents, rows):
    tree = sharding.region_tree(regions=2, racks=2, shards=4)
    placed = sharding.place_documents(documents, tree, sharding.with_new_region(tree)).collect()
    texts = {i: (t or "").encode() for i, t, _ in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in placed} == {
        i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 16)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(16))


def test_heavier_shards_get_more_and_other_subtrees_keep_theirs(spark):
    ids = spark.range(20000).selectExpr("id")
    leaf = [sharding.Node(f"{i}", shard=i, shard_weight=w) for i, w in enumerate((1.0, 1.0, 2.0))]
    before = sharding.Node("", tuple(leaf))
    after = sharding.Node("", (*leaf[:2], sharding.Node("2", shard=2, shard_weight=4.0)))
    got = ids.select(sharding.shard_of(ids.id, before).alias("a"), sharding.shard_of(ids.id, after).alias("b")).collect()
    counts = Counter(r.a for r in got)
    assert abs(counts[2] - 10000) < 400 and abs(counts[0] - 5000) < 400
    assert all(r.b in (r.a, 2) for r in got)


def _figures(text: str | None) -> tuple:
    found = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
    failed = len(found) < 20 or 100 * len(covered) > 30 * len(found)
    return (len(found), sum(map(len, found)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_figures(spark, documents, rows):
    more = [(9001, "# a|b <c>\n" * 3 + "# a|b <c>", None), (9002, "w1 w2 w3 w4 w5 w6 w7 w8 " * 2 + "end", "alone")]
    got = quality.document_verdicts(documents.unionByName(spark.createDataFrame(more, SCHEMA))).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: _figures(t) for i, t, _ in rows + more}
    assert all(not (r.kept and r.base_failed) for r in got)


def test_a_bad_host_takes_its_good_documents_along(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), "too short"
    rows = [(i, bad if i % 10 else good, "bad") for i in range(200)]
    rows += [(1000 + i, good + f" {i}", f"fine{i % 9}") for i in range(900)]
    rows += [(5000, good, None), (5001, bad, None)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == {5000, *range(1000, 1900)}


def test_hosts_are_judged_against_the_others(spark):
    """40 % failures are too many where others have 5 %, but a few documents prove nothing."""
    good, bad = " ".join(f"word{i}" for i in range(40)), "too short"

    def host(name: str, n: int, share: float) -> list[tuple]:
        return [(good if i >= share * n else bad, name) for i in range(n)]

    rows = [r for k in range(20) for r in host(f"usual{k}", 200, 0.05)]
    rows += host("poor", 200, 0.4) + host("small", 3, 0.7) + host("worse", 200, 0.1)
    frame = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(rows)], SCHEMA)
    got = {frame_row.doc_id: frame_row.host_rejected for frame_row in quality.document_verdicts(frame).collect()}
    assert {h for i, (_, h) in enumerate(rows) if got[i]} == {"poor"}
    # Where all hosts are as bad, none stands out.
    even = spark.createDataFrame([(i, t, f"h{i % 7}") for i, (t, _) in enumerate(host("", 1400, 0.4))], SCHEMA)
    assert not any(r.host_rejected for r in quality.document_verdicts(even).collect())


def test_every_rule_drops_documents_of_good_hosts(spark):
    good = [f"word{i}" for i in range(40)]
    texts = [" ".join(good), " ".join(w + "***" for w in good), " ".join(w * 4 for w in good)]
    rows = [(i, t, "fine") for i, t in enumerate(texts)] + [(100 + i, texts[0] + f" {i}", "fine") for i in range(50)]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.base_failed, r.kept, r.host_rejected) for r in quality.document_verdicts(frame).collect()}
    assert [got[i] for i in range(3)] == [(False, True, False), (False, False, False), (False, False, False)]
    assert {r.doc_id for r in quality.keep_good(frame).collect()} == {0, *range(100, 150)}


def test_quality_keeps_clashing_columns(spark):
    text = " ".join(f"word{i}" for i in range(40))
    frame = spark.createDataFrame([(1, text, "h", 5, True)], SCHEMA + ", n_words long, kept boolean")
    assert quality.keep_good(frame).collect() == frame.collect()
    assert quality.keep_good(frame.limit(0)).collect() == []


def _components(rows: list[tuple], n: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text, _ in rows:
        found = words(lowered(text))
        grams = {tuple(found[k : k + n]) for k in range(len(found) - n + 1)}
        sets[i] = grams or ({tuple(found)} if found else set())
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: (len(sets[i]), top(i)) for i in sets}


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_links_match_all_pairs(documents, rows, n, percent):
    got = jaccard_join.link_documents(documents, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _components(rows, n, percent)
    assert len(got) == len(rows)


def test_near_copies_leave_the_first(documents, rows):
    expected = {i for i, (_, c) in _components(rows, 5, 80).items() if i == c}
    assert {r.doc_id for r in jaccard_join.drop_near_copies(documents).collect()} == expected
    assert jaccard_join.drop_near_copies(documents.limit(0)).collect() == []


def test_near_copies_go_by_row(spark):
    def text(k: int) -> str:
        return " ".join(f"w{k}x{i}" for i in range(30))

    rows = [(1, text(1), "a"), (1, text(1), "a"), (1, text(1), "b"), (2, text(1) + " end", "a"),  # one row twice, and copies
            (None, text(2), "a"), (None, text(2), "a"), (None, text(2) + " end", "a"), (None, text(3), "a"),
            (4, text(4), "a"), (5, text(4), "a"), (5, text(5), "a"),  # a doc_id with a copy and a text of its own
            (6, text(6), "a"), (6, text(6) + " end", "a"), (7, None, "a"), (7, None, "a")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3).selectExpr("*", "1 AS _id", "2 AS _key", "3 AS row")
    got = jaccard_join.drop_near_copies(frame).collect()
    assert sorted((r.doc_id or 0, (r.text or "none").split("x")[0], r.source) for r in got) == [
        (0, "w2", "a"), (0, "w3", "a"), (1, "w1", "a"), (4, "w4", "a"), (5, "w5", "a"), (6, "w6", "a"), (7, "none", "a"), (7, "none", "a")]


def _without_repeats(rows: list[tuple], window: int) -> dict[int, tuple]:
    first: dict[tuple, int] = {}
    texts = {i: words(t) for i, t, _ in rows}
    for i in sorted(texts):
        for k in range(len(texts[i]) - window + 1):
            first.setdefault(tuple(texts[i][k : k + window]), i)
    out = {}
    for i, found in texts.items():
        gone = {k + j for k in range(len(found) - window + 1)
                if first[tuple(found[k : k + window])] < i for j in range(window)}
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        out[i] = (len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


@pytest.mark.parametrize("window", [13, 5])
def test_repeats_match_all_windows(documents, rows, window):
    got = repeats.remove_repeats(documents, window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == _without_repeats(rows, window)


def test_repeats_of_nothing(documents):
    assert repeats.remove_repeats(documents.limit(0)).collect() == []
