"""Whiten vectors: uncorrelated components of variance one, most varied first.

Equal vectors are grouped first. The mean and the covariance take each distinct
vector once, weighted by how often it occurs, and each is whitened once; the
result is joined back to the rows. Vectors of whole numbers make grouping and
sums exact, in whatever order tasks end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.frames import stored

#: Vectors that make up more than one in so many rows are joined by broadcast: there are fewer than that.
HOT_SHARE = 1000
#: Smaller variances, against the largest, are rounding errors of vectors that don't vary.
NO_VARIANCE = 1e-12

WHITENED = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def fixed_point(vector: Column, steps: int, offset: int = 0) -> Column:
    """Numbers as whole steps of 1 / ``steps``, rounded down and shifted by ``offset``.

    Null if the vector is null or holds a null or a number that isn't finite.
    """
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(finite, F.transform(vector, lambda c: F.floor(steps * c.cast("double")) + offset))


def _added(parts: DataFrame) -> DataFrame:
    """Sums of n and, place by place, of values over the rows with one ``key``."""

    def add(rows: pa.Table) -> pa.Table:
        values = sum(np.asarray(v.values) for chunk in rows["values"].chunks for v in chunk)
        return pa.table({"key": rows["key"][:1], "n": pa.array([sum(rows["n"].to_pylist())], pa.int64()),
                         "values": pa.array([values], rows.schema.field("values").type)})

    return parts.groupBy("key").applyInArrow(add, parts.schema)


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size)


def _sums(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The weight of all vectors, and their weighted sum. Where lengths differ, the most frequent one counts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths, weights = batch.column(0).value_lengths().to_numpy(), batch.column(1).to_numpy()
            for size in np.unique(lengths):
                mine = lengths == size
                total = totals.setdefault(int(size), [0, 0])
                total[0] += int(weights[mine].sum())
                total[1] += weights[mine] @ _matrix(batch.column(0).filter(pa.array(mine)), size)
        yield pa.record_batch([pa.array(list(totals), pa.int64()), pa.array([n for n, _ in totals.values()], pa.int64()),
                               pa.array([s for _, s in totals.values()], pa.list_(pa.int64()))], ["key", "n", "values"])

    parts = distinct.select("x", "weight").mapInArrow(add, "key long, n long, values array<long>")
    most = _added(parts).orderBy(F.desc("n"), "key").first()
    return (most.n, np.array(most["values"], np.int64)) if most else (0, np.zeros(0, np.int64))


def _covariance(distinct: DataFrame, n: int, total: np.ndarray) -> np.ndarray:
    """The weighted covariance matrix; vectors are centred before they are multiplied."""
    size = len(total)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((size, size))
        for batch in batches:
            apart = (n * _matrix(batch.column(0), size) - total) / n
            product += (apart * batch.column(1).to_numpy()[:, None]).T @ apart
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(np.zeros(size, np.int64)),
                               pa.array(list(product), pa.list_(pa.float64()))], ["key", "n", "values"])

    parts = distinct.select("x", "weight").mapInArrow(multiply, "key long, n long, values array<double>")
    out = np.zeros((size, size))
    for row in _added(parts).collect():  # as many rows as a vector has numbers
        out[row.key] = row["values"]
    return (out + out.T) / (2 * n)


def _identity_error(whitened: DataFrame, n: int, used: int) -> float | None:
    """The largest difference between the whitened vectors' covariance and the identity."""
    if not used:
        return None
    value = [F.get("whitened", F.lit(i)) for i in range(used)]
    means = whitened.agg(*(F.sum(F.col("weight") * v) / n for v in value)).first()
    apart = [v - m for v, m in zip(value, means)]
    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    found = whitened.agg(*(F.sum(F.col("weight") * apart[i] * apart[j]) / n for i, j in pairs)).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whiten_vectors(vectors: DataFrame, components: int = 8, count_repeats: bool = True) -> DataFrame:
    """Whitened components of every vector (vec_id, x: whole numbers).

    The components are the covariance's eigenvectors, by falling eigenvalue; a
    vector's value on each is its distance from the mean there, over the square
    root of the eigenvalue. With ``count_repeats``, a vector weighs as often as
    it occurs, else once.

    Returns for each row vec_id, n (the fit's total weight), deviation (n times
    the distance from the mean, squared; exact, and null beyond a long),
    whitened and explained (the eigenvalue's share of all variance) by
    component, and identity_error (how far whitened's covariance is from the
    identity). Null and empty vectors are left out, as are those of another
    length than most have. Components without variance are null. Rows may share
    a vec_id or have none.
    """
    spark = vectors.sparkSession
    rows = vectors.filter("size(x) > 0").select(F.col("vec_id").cast("long"), F.col("x").cast("array<long>").alias("x"))
    key = F.unhex(F.sha2(F.array_join("x", ","), 256)).alias("key")
    weight = F.count("*") if count_repeats else F.lit(1).cast("long")
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight"), F.count("*").alias("rows")).withColumn("key", key), "distinct-vectors")
    n, total = _sums(distinct)
    if not n:
        return spark.createDataFrame([], WHITENED)
    distinct = distinct.filter(F.size("x") == len(total))
    covariance = _covariance(distinct, n, total)
    spread, axes = np.linalg.eigh(covariance)
    spread, axes = spread[::-1][:components], axes[:, ::-1][:, :components]
    used = int((spread > NO_VARIANCE * np.trace(covariance)).sum())
    scaled = axes[:, :used] / np.sqrt(spread[:used])
    unused = [None] * (len(spread) - used)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _matrix(batch.column(0), len(total)) - total
            exact = (apart.astype(float) ** 2).sum(1) < 2.0**63
            yield pa.record_batch([
                *batch.columns[1:], pa.array((apart * apart).sum(1), mask=~exact),
                pa.array([[*y, *unused] for y in (apart / n @ scaled).tolist()], pa.list_(pa.float64())),
            ], ["key", "weight", "rows", "deviation", "whitened"])

    whitened = stored(distinct.select("x", "key", "weight", "rows").mapInArrow(
        whiten, "key binary, weight long, rows long, deviation long, whitened array<double>"), "whitened-vectors")
    error = _identity_error(whitened, n, used)

    everything = rows.select("vec_id", key)
    found = whitened.select("key", "rows", "deviation", "whitened")
    all_rows = n if count_repeats else whitened.agg(F.sum("rows")).first()[0]
    is_hot = F.col("rows") * HOT_SHARE > all_rows
    hot = found.filter(is_hot)
    if hot.isEmpty():
        joined = everything.join(found, "key")
    else:
        others = everything.join(F.broadcast(hot.select("key")), "key", "left_anti")
        joined = everything.join(F.broadcast(hot), "key").unionByName(others.join(found.filter(~is_hot), "key"))
    variance = np.trace(covariance)
    explained = [float(e / variance) if variance else None for e in spread]
    return joined.select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*(F.lit(e) for e in explained)).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
