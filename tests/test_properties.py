"""Indicators do not depend on row order, file layout, spelling variant or comparatives."""

from __future__ import annotations

import os
import random
import tempfile

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.plans import indicators
from tests.golden import SPELLINGS, write_tables

SYNONYM = {a: b for a, b in SPELLINGS.values()} | {b: a for a, b in SPELLINGS.values()}


def _perturb(folder: str, seed: int, parts: int, swap: bool, comparatives: int) -> str:
    rng = random.Random(seed)
    out = tempfile.mkdtemp(prefix="perturbed-", dir="/tmp")
    for name in os.listdir(folder):
        frame = pd.read_parquet(os.path.join(folder, name))
        if name.startswith("dfp_"):
            if swap:
                frame["ds_conta"] = frame["ds_conta"].map(lambda s: SYNONYM.get(s, s))
            if comparatives and len(frame):
                # Made-up prior-year rows with arbitrary amounts: never current.
                extra = frame.sample(n=comparatives, replace=True, random_state=seed).copy()
                extra["ordem_exerc"] = "PENÚLTIMO"
                extra["vl_conta"] = [rng.uniform(-1e6, 1e6) for _ in range(len(extra))]
                frame = pd.concat([frame, extra], ignore_index=True)
            frame = frame.sample(frac=1.0, random_state=seed).reset_index(drop=True)
            os.makedirs(os.path.join(out, name))
            for i, chunk in enumerate(
                [frame.iloc[j::parts] for j in range(parts)]
            ):
                chunk.to_parquet(os.path.join(out, name, f"part-{i}.parquet"), index=False)
        else:
            frame.to_parquet(os.path.join(out, name), index=False)
    return out


def _results(spark, folder):
    roe = sorted(
        (r.cd_cvm, r.dt_refer, r.roe_percentual)
        for r in indicators.roe_by_filing(*_inputs(spark, folder)).collect()
    )
    margin = sorted(
        (r.denom_cia, r.dt_refer, r.margem_financeira)
        for r in indicators.financial_margin(spark, folder).collect()
    )
    growth = sorted(
        (r.cd_cvm, r.ano, r.yoy_lucro) for r in indicators.yoy_net_income(spark, folder).collect()
    )
    return roe, margin, growth


def _inputs(spark, folder):
    from ledgerlens.sources.tables import read_ledger, read_table

    return read_ledger(spark, folder), read_table(spark, folder, "concepts")


BASE = write_tables(tempfile.mkdtemp(prefix="golden-", dir="/tmp"))


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(0, 1000), parts=st.integers(1, 4), swap=st.booleans(),
       comparatives=st.integers(0, 6))
def test_indicators_are_invariant(spark, seed, parts, swap, comparatives):
    expected = _results(spark, BASE)
    assert _results(spark, _perturb(BASE, seed, parts, swap, comparatives)) == expected
