"""Indicators on the hand-built panel match values worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from ledgerlens.plans import checks, compare, explore, indicators
from tests.golden import write_tables


@pytest.fixture(scope="module")
def golden():
    return write_tables(tempfile.mkdtemp(prefix="golden-", dir="/tmp"))


@pytest.fixture(scope="module")
def golden_with_lookalike():
    return write_tables(tempfile.mkdtemp(prefix="golden9-", dir="/tmp"), codes=(1, 2, 3, 9))


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_return_on_equity(spark, golden):
    rows = by_key(indicators.roe_by_filing(*_ledger(spark, golden)), "cd_cvm", "dt_refer")
    expected = {
        (1, "2021-12-31"): 12.5, (1, "2022-12-31"): 11.0, (1, "2023-12-31"): 11.0,
        (2, "2021-12-31"): -5.0, (2, "2022-12-31"): 8.0, (2, "2023-12-31"): 20.0,
        (3, "2021-12-31"): None,
    }
    assert {k: r.roe_percentual for k, r in rows.items()} == expected


def _ledger(spark, root):
    from ledgerlens.sources.tables import read_ledger, read_table

    return read_ledger(spark, root), read_table(spark, root, "concepts")


def test_return_on_equity_sorted_by_name_then_date(spark, golden):
    rows = indicators.return_on_equity(spark, golden).collect()
    assert [(r.denom_cia, r.dt_refer) for r in rows] == sorted(
        (r.denom_cia, r.dt_refer) for r in rows
    )
    assert len(rows) == 7


def test_financial_margin(spark, golden):
    rows = {(r.denom_cia, r.dt_refer): r for r in indicators.financial_margin(spark, golden).collect()}
    assert rows[("BANCO ALFA S.A.", "2021-12-31")].margem_financeira == 40.0
    assert rows[("BANCO ALFA S.A.", "2022-12-31")].margem_financeira == 35.0
    assert rows[("BANCO ALFA S.A.", "2023-12-31")].margem_financeira == 25.0
    assert rows[("BANCO ÁGUIA S.A.", "2021-12-31")].margem_financeira == 45.0
    assert rows[("BANCO ÁGUIA S.A.", "2022-12-31")].margem_financeira == 33.33
    assert rows[("BANCO ÁGUIA S.A.", "2023-12-31")].margem_financeira == 50.0
    assert rows[("BANCO ZETA S.A.", "2021-12-31")].margem_financeira == 20.0
    zeta = rows[("BANCO ZETA S.A.", "2023-12-31")]
    assert zeta.receita_financeira == 0.0 and zeta.margem_financeira is None


def test_efficiency_and_growth(spark, golden):
    eff = by_key(indicators.efficiency_ratio(spark, golden), "cd_cvm", "ano")
    assert {k: r.eficiencia for k, r in eff.items()} == {
        (1, 2021): 30.0, (1, 2022): 33.33, (1, 2023): 40.0,
        (2, 2021): 40.0, (2, 2022): 37.5, (2, 2023): 25.0,
        (3, 2021): 50.0, (3, 2023): None,
    }
    ni = by_key(indicators.yoy_net_income(spark, golden), "cd_cvm", "ano")
    assert {k: r.yoy_lucro for k, r in ni.items()} == {
        (1, 2021): None, (1, 2022): 10.0, (1, 2023): 10.0,
        (2, 2021): None, (2, 2022): -300.0, (2, 2023): 200.0,
        (3, 2021): None, (3, 2023): None,
    }
    rev = by_key(indicators.yoy_revenue(spark, golden), "cd_cvm", "ano")
    assert {k: r.yoy_receita for k, r in rev.items()} == {
        (1, 2021): None, (1, 2022): 20.0, (1, 2023): 20.0,
        (2, 2021): None, (2, 2022): -25.0, (2, 2023): 61.33,
        (3, 2021): None, (3, 2023): None,
    }


def test_compound_growth(spark, golden):
    ni = by_key(indicators.cagr_net_income(spark, golden, 2021, 2023), "cd_cvm")
    assert {k[0]: r.cagr_lucro for k, r in ni.items()} == {1: 10.0, 2: None, 3: 50.0}
    rev = by_key(indicators.cagr_revenue(spark, golden, 2021, 2023), "cd_cvm")
    assert {k[0]: r.cagr_receita for k, r in rev.items()} == {1: 20.0, 2: 10.0, 3: None}


def test_rankings(spark, golden):
    eff = compare.efficiency_ranking(spark, golden).filter("posicao = 1").collect()
    assert {r.ano: r.cd_cvm for r in eff} == {2021: 1, 2022: 1, 2023: 2}
    top_ni = compare.growth_ranking(spark, golden, "lucro_liquido", 10, 2021, 2023).collect()
    assert top_ni[0].cd_cvm == 3 and top_ni[0].posicao == 1
    top_rev = compare.growth_ranking(spark, golden, "receita_financeira", 10, 2021, 2023).collect()
    assert top_rev[0].cd_cvm == 1


def test_sector_margin_and_crisis(spark, golden):
    margin = by_key(compare.margin_vs_policy_rate(spark, golden), "ano")
    assert {k[0]: r.margem_setor for k, r in margin.items()} == {2021: 40.0, 2022: 34.07, 2023: 40.67}
    crisis = by_key(compare.crisis_comparison(spark, golden), "cd_cvm")
    assert {k[0]: r.variacao for k, r in crisis.items()} == {1: -1.5, 2: 19.0, 3: None}


def test_checks(spark, golden):
    gaps = checks.missing_periods(spark, golden, 2021, 2023, ("lucro_liquido",)).collect()
    assert [(r.cd_cvm, r.ano) for r in gaps] == [(3, 2022)]
    assert checks.duplicate_facts(spark, golden).count() == 0
    counts = {r.statement: r.rows for r in explore.table_row_counts(spark, golden).collect()}
    assert counts == {"BPA": 12, "BPP": 11, "DRE": 58}
    coverage = by_key(explore.entity_coverage(spark, golden), "cd_cvm")
    assert {k[0]: r.total_linhas for k, r in coverage.items()} == {1: 25, 2: 25, 3: 8}


def test_lookup_finds_lookalike_by_accented_pattern(spark, golden_with_lookalike):
    rows = explore.company_lookup(spark, golden_with_lookalike, "águia").collect()
    assert sorted(r.cd_cvm for r in rows) == [2, 9]
