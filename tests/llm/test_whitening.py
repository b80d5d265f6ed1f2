"""Whitened vectors against numpy over all rows at once. All vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening
from ledgerlens.llm.whitening import fixed_point, whiten_vectors

SCHEMA = "vec_id long, x array<long>"


def _rows(seed: int = 3, n: int = 400, size: int = 12) -> list[tuple[int | None, list[int] | None]]:
    """Vectors far from zero with correlated entries; one of them makes up a third."""
    rng = np.random.default_rng(seed)
    x = (rng.normal(size=(n, size)) @ rng.normal(size=(size, size)) * 50).astype(int) + 100_000
    x[: n // 3] = x[0]
    return [(int(i), [int(c) for c in v]) for i, v in enumerate(x)]


def _check(got: list, rows: list[tuple[int, list[int]]], fit: np.ndarray, components: int) -> None:
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    covariance = centred.T @ centred / n
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1][:components], axes[:, ::-1][:, :components]
    by_id = {r.vec_id: r for r in got}
    assert len(got) == len(rows) and set(by_id) == {i for i, _ in rows}
    expected = (np.array([v for _, v in rows]) - total / n) @ axes / np.sqrt(spread)
    found = np.array([by_id[i].whitened for i, _ in rows])
    signs = np.sign((expected * found).sum(0))
    assert np.allclose(expected, found * signs, atol=1e-6)
    for i, v in rows:
        row = by_id[i]
        assert row.n == n and row.deviation == sum((n * a - int(s)) ** 2 for a, s in zip(v, total))
        assert np.allclose(row.explained, spread / np.trace(covariance)) and row.identity_error < 1e-6


@pytest.mark.parametrize("hot_share", [1000, 1])
def test_components_match_numpy(spark, monkeypatch, hot_share):
    monkeypatch.setattr(whitening, "HOT_SHARE", hot_share)  # with and without rows joined by broadcast
    rows = _rows()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7).selectExpr("*", "1 AS key", "2 AS rows")
    _check(whiten_vectors(frame, 5).collect(), rows, np.array([v for _, v in rows]), 5)


def test_repeats_can_weigh_once(spark):
    rows = _rows(4)
    fit = np.unique(np.array([v for _, v in rows]), axis=0)
    _check(whiten_vectors(spark.createDataFrame(rows, SCHEMA), 3, count_repeats=False).collect(), rows, fit, 3)


def test_odd_vectors(spark):
    rows = _rows(5, n=40, size=4)
    odd = [(900, None), (901, []), (902, [1, 2, 3])]
    got = whiten_vectors(spark.createDataFrame([*rows, *odd], SCHEMA), 8).collect()
    _check(got, rows, np.array([v for _, v in rows]), 4)
    same = whiten_vectors(spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [5, 7])], SCHEMA), 8).collect()
    assert len(same) == 3 and all(r.whitened[1] is None and r.whitened[0] is not None for r in same)
    alone = whiten_vectors(spark.createDataFrame([(1, [5, 5])], SCHEMA)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in alone] == [(0, [None] * 2, [None] * 2, None)]
    assert whiten_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_fixed_point(spark):
    values = [[0.5, -0.001], [0.0, None], None, [float("nan")], [float("-inf")], []]
    frame = spark.createDataFrame([(v,) for v in values], "v array<float>").coalesce(1)
    got = [r[0] for r in frame.select(fixed_point(frame.v, 1024, 100_000)).collect()]
    assert got == [[100_512, 99_998], None, None, None, None, []]
