"""Operators against brute-force versions on small generated rows."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.labels import fold_label
from ledgerlens.functions.metrics import compound_growth, growth_percent, percent_ratio
from ledgerlens.operators.ranking import rank_within, top_k_within


def _values(seed: int, n: int, distinct: int):
    rng = random.Random(seed)
    return [(rng.choice([2020, 2021, 2022]), i, float(rng.randint(-distinct, distinct)))
            for i in range(n)]


def _plain_rank(spark, rows, ascending):
    df = spark.createDataFrame(rows, "ano int, cd_cvm long, v double")
    order = F.col("v") if ascending else F.col("v").desc()
    return df.withColumn("posicao", F.rank().over(Window.partitionBy("ano").orderBy(order)))


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 400), distinct=st.integers(0, 30),
       ascending=st.booleans())
def test_rank_within_equals_window_rank(spark, seed, n, distinct, ascending):
    rows = _values(seed, n, distinct)
    df = spark.createDataFrame(rows, "ano int, cd_cvm long, v double")
    got = {(r.ano, r.cd_cvm): r.posicao
           for r in rank_within(df, "ano", "v", ascending, buckets=8).collect()}
    want = {(r.ano, r.cd_cvm): r.posicao for r in _plain_rank(spark, rows, ascending).collect()}
    assert got == want


@settings(max_examples=6, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 400), distinct=st.integers(0, 30),
       k=st.integers(1, 12))
def test_top_k_within_keeps_ties(spark, seed, n, distinct, k):
    rows = _values(seed, n, distinct)
    df = spark.createDataFrame(rows, "ano int, cd_cvm long, v double")
    got = {(r.ano, r.cd_cvm): r.posicao
           for r in top_k_within(df, "ano", "v", k, salt_on="cd_cvm", salt_buckets=5).collect()}
    want = {(r.ano, r.cd_cvm): r.posicao
            for r in _plain_rank(spark, rows, False).filter(F.col("posicao") <= k).collect()}
    assert got == want


def test_ratio_and_growth_guards(spark):
    df = spark.createDataFrame(
        [(10.0, 0.0), (None, 5.0), (-50.0, 100.0), (100.0, -50.0), (8.0, 27.0)],
        "a double, b double",
    )
    rows = df.select(
        percent_ratio("a", "b").alias("r"),
        growth_percent("b", "a").alias("g"),
        compound_growth("a", "b", 3).alias("c"),
    ).collect()
    assert rows[0].r is None
    assert rows[1].r is None and rows[1].g is None
    assert rows[2].g == -300.0
    assert rows[3].c is None
    assert math.isclose(rows[4].c, 50.0)
    assert compound_growth("a", "b", 0) is not None


def test_label_normal_form():
    # NFD (decomposed) and upper-case spellings with odd spacing fold together.
    plain = "Patrimônio Líquido Consolidado"
    decomposed = "Patrimônio Líquido  Consolidado "
    assert fold_label(plain) == fold_label(decomposed) == fold_label(plain.upper())
    assert fold_label(plain) == "patrimonio liquido consolidado"
    assert fold_label(None) is None


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    from ledgerlens.operators.broadcast import bounded_broadcast

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")

        def plan(side):
            joined = big.join(side, "k")
            return joined._jdf.queryExecution().executedPlan().toString()

        assert "BroadcastHashJoin" in plan(bounded_broadcast(small, max_rows=10))
        assert "BroadcastHashJoin" not in plan(bounded_broadcast(small, max_rows=9))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
