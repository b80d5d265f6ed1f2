"""Runs of repeated words against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import words as hashing
from ledgerlens.llm.periodic_runs import collapse_runs, find_runs


def _plain(words: list, turns: int = 3, least: int = 24) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, from comparisons at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // turns + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i - start + period >= max(least, turns * period):
                found.setdefault((start, i - start + period), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(rng: random.Random) -> list[int]:
    """Numbers of made-up words: noise, repeated phrases and equal words with single others between."""
    words: list[int] = []
    for _ in range(rng.randint(1, 8)):
        phrase = [rng.randrange(rng.choice([2, 3, 50])) for _ in range(rng.randint(1, 60))]
        once = [0] * rng.randint(1, 40) + [1]
        words += rng.choice([phrase, phrase * rng.randint(2, 9), once * rng.randint(2, 8)])[: rng.randint(1, 400)]
    return words


def test_runs_match_a_plain_search():
    rng = random.Random(11)
    for _ in range(400):
        words = _repetitive(rng)
        runs = find_runs(np.array(words, np.uint64) + np.uint64(9), 3, 24, len(words))
        assert list(zip(runs.start, runs.end - runs.start, runs.period)) == _plain(words), words


def test_long_repeats_take_no_longer_than_noise():
    words = np.zeros(1_000_001, np.uint64)
    words[500_000] = 1
    runs = find_runs(words, 3, 24, len(words))
    assert list(zip(runs.start, runs.end, runs.period)) == [(0, 500_000, 1), (500_001, 1_000_001, 1)]


def test_texts_keep_one_turn(spark):
    rng = random.Random(12)
    texts = [" ".join(f"w{k}é" for k in _repetitive(rng)) for _ in range(60)]
    texts += ["", " \n\t", None, "one", "\n a\t b  c ", "x " * 30, "same " * 24, "same " * 23]
    frame = spark.createDataFrame([*enumerate(texts), (0, texts[0]), (None, "x " * 30)], "doc_id long, text string")
    frame = frame.selectExpr("doc_id", "text", "1 AS runs", "2 AS collapsed")  # other columns may have any name
    rows = collapse_runs(frame.repartition(5)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        text = "x " * 30 if row.doc_id is None else texts[row.doc_id]
        words = (text or "").split()
        expected = _plain(words)
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.n_words == len(words)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_runs_that_are_always_caught(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "doc_id long, text string"), turns=2)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["ab  cd\n" * 40 + "x" * 500 + " é", None, "Ab", "y" * 300], pa.string())
    whole = [w for _, w in hashing.hash_chunks(texts, lower=True)]
    monkeypatch.setattr(hashing, "CHUNK_BYTES", 50)
    pieces = [w for _, w in hashing.hash_chunks(texts, lower=True)]
    assert len(pieces) > len(whole)
    assert np.array_equal(np.concatenate([w.hashes for w in whole]), np.concatenate([w.hashes for w in pieces]))
    assert np.array_equal(np.concatenate([w.lengths() for w in whole]), np.concatenate([w.lengths() for w in pieces]))
