"""One change at a time to the hand-built ledger, and what each job must do with it."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from ledgerlens.plans import checks, explore, indicators
from tests.golden import write_tables


def _changed(change) -> str:
    folder = write_tables(tempfile.mkdtemp(prefix="edge-", dir="/tmp"))
    path = os.path.join(folder, "dfp_dre.parquet")
    frame = pd.read_parquet(path)
    change(frame).to_parquet(path, index=False)
    return folder


def _repeat_as_version_2(frame: pd.DataFrame) -> pd.DataFrame:
    again = frame[(frame.cd_cvm == 1) & (frame.dt_refer == "2022-12-31")].copy()
    again["versao"] = 2
    return pd.concat([frame, again], ignore_index=True)


def _rename_in_2023(frame: pd.DataFrame) -> pd.DataFrame:
    frame.loc[(frame.cd_cvm == 1) & (frame.dt_refer == "2023-12-31"), "denom_cia"] = "BANCO ALFA NOVO S.A."
    return frame


def _null_name(frame: pd.DataFrame) -> pd.DataFrame:
    frame.loc[frame.cd_cvm == 2, "denom_cia"] = None
    return frame


def _empty_net_income(frame: pd.DataFrame) -> pd.DataFrame:
    hit = (frame.cd_cvm == 1) & (frame.dt_refer == "2021-12-31") & (frame.cd_conta == "3.10")
    frame.loc[hit, "vl_conta"] = None
    return frame


@pytest.fixture(scope="module")
def base():
    return write_tables(tempfile.mkdtemp(prefix="edge-base-", dir="/tmp"))


def test_repeated_filing_multiplies_roe_doubles_margin_and_is_reported(spark):
    folder = _changed(_repeat_as_version_2)
    roe = [r for r in indicators.return_on_equity(spark, folder).collect()
           if r.denom_cia == "BANCO ALFA S.A." and r.dt_refer == "2022-12-31"]
    assert len(roe) == 2 and {r.roe_percentual for r in roe} == {11.0}
    margin = [r for r in indicators.financial_margin(spark, folder).collect()
              if r.denom_cia == "BANCO ALFA S.A." and r.dt_refer == "2022-12-31"]
    assert [(r.receita_financeira, r.resultado_bruto) for r in margin] == [(2400.0, 840.0)]
    dup = {(r.cd_cvm, r.dt_refer, r.concept): (r.linhas, r.versoes)
           for r in checks.duplicate_facts(spark, folder).collect()}
    assert dup[(1, "2022-12-31", "lucro_liquido")] == (2, 2)
    latest = {(r.cd_cvm, r.dt_refer): r for r in indicators.return_on_equity_latest(spark, folder).collect()}
    assert latest[(1, "2022-12-31")].versao_dre == 2 and latest[(1, "2022-12-31")].roe == 11.0


def test_renamed_company_splits_coverage_but_not_growth(spark, base):
    folder = _changed(_rename_in_2023)
    rows = [r for r in explore.entity_coverage(spark, folder).collect() if r.cd_cvm == 1]
    assert sorted(r.denom_cia for r in rows) == ["BANCO ALFA NOVO S.A.", "BANCO ALFA S.A."]

    def growth(root):
        yoy = {(r.cd_cvm, r.ano): r.yoy_lucro for r in indicators.yoy_net_income(spark, root).collect()}
        cagr = {r.cd_cvm: r.cagr_lucro
                for r in indicators.cagr_net_income(spark, root, 2021, 2023).collect()}
        return yoy, cagr

    assert growth(folder) == growth(base)


def test_null_name_never_matches_a_pattern(spark):
    folder = _changed(_null_name)
    rows = explore.company_lookup(spark, folder, "banco").collect()
    assert sorted(r.cd_cvm for r in rows) == [1, 3]


def test_empty_amount_gives_null_roe(spark):
    folder = _changed(_empty_net_income)
    rows = {(r.cd_cvm, r.dt_refer): r for r in indicators.roe_by_filing(
        *_inputs(spark, folder)).collect()}
    assert rows[(1, "2021-12-31")].lucro_liquido is None
    assert rows[(1, "2021-12-31")].roe_percentual is None


def _inputs(spark, folder):
    from ledgerlens.sources.tables import read_ledger, read_table

    return read_ledger(spark, folder), read_table(spark, folder, "concepts")


def _restate_2022_net_income(frame: pd.DataFrame) -> pd.DataFrame:
    # Version 2 of bank 1's 2022 filing restates net income from 110 to 132.
    again = frame[(frame.cd_cvm == 1) & (frame.dt_refer == "2022-12-31")].copy()
    again["versao"] = 2
    again.loc[(again.cd_conta == "3.10") & (again.ordem_exerc == "ÚLTIMO"), "vl_conta"] = 132.0
    return pd.concat([frame, again, again.iloc[:1]], ignore_index=True)


def test_latest_panel_and_restated_indicators(spark):
    folder = _changed(_restate_2022_net_income)
    panel = {(r.cd_cvm, r.dt_refer): r for r in indicators.concept_panel_latest(spark, folder).collect()}
    assert panel[(1, "2022-12-31")].lucro_liquido == 132.0
    assert panel[(1, "2022-12-31")].receita_financeira == 1200.0
    summed = {(r.cd_cvm, r.dt_refer): r for r in indicators.concept_panel_frame(
        *_inputs(spark, folder)).collect()}
    assert summed[(1, "2022-12-31")].lucro_liquido == 110.0 + 132.0
    restated = {r.versao: r for r in indicators.restated_indicators(spark, folder).collect()}
    assert set(restated) == {1, 2}
    assert restated[1].roe == 11.0 and restated[1].versao_anterior is None
    assert restated[2].versao_anterior == 1
    assert restated[2].roe is None  # version 2 has no equity row of its own
