"""Physical plans: no Python in indicator plans, one scan and no join for the margin."""

from __future__ import annotations

from ledgerlens.plans import compare, indicators


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plans_run_no_python(spark, sf0001):
    for job in (
        indicators.return_on_equity,
        indicators.financial_margin,
        indicators.efficiency_ratio,
        indicators.yoy_net_income,
        indicators.cagr_net_income,
        compare.roe_ranking,
        compare.efficiency_ranking,
    ):
        text = plan_text(job(spark, sf0001))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_financial_margin_scans_once_and_joins_only_the_dictionary(spark, sf0001):
    df = indicators.financial_margin(spark, sf0001)
    physical = plan_text(df)
    assert physical.count("dfp_dre.parquet") == 1
    assert "dfp_bpp" not in physical and "dfp_bpa" not in physical
    assert "SortMergeJoin" not in physical and "ShuffledHashJoin" not in physical


def test_filters_reach_the_scan(spark, sf0001):
    df = indicators.net_income_series(spark, sf0001)
    text = plan_text(df)
    assert "EqualTo(ordem_exerc,ÚLTIMO)" in text
    assert "cnpj_cia" not in text.split("ReadSchema")[1].split("\n")[0]
