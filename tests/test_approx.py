"""Approximate jobs against exact brute-force answers over the stored tables."""

from __future__ import annotations

import math

import pytest

from ledgerlens.plans import compare
from tests.compare import duckdb_tables
from tests.conftest import tables_dir

EXACT_ROE = """
WITH cur AS (
    SELECT 'DRE' AS statement, cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_dre WHERE ordem_exerc = 'ÚLTIMO'
    UNION ALL
    SELECT 'BPP', cd_cvm, dt_refer, ds_conta, vl_conta FROM dfp_bpp WHERE ordem_exerc = 'ÚLTIMO'
)
SELECT CAST(year(CAST(r.dt_refer AS DATE)) AS INTEGER) AS ano,
       SUM(CASE WHEN c.concept = 'lucro_liquido' THEN r.vl_conta END)
         / NULLIF(SUM(CASE WHEN c.concept = 'patrimonio_liquido' THEN r.vl_conta END), 0) * 100 AS roe
FROM cur r JOIN concepts c ON c.ds_conta = r.ds_conta AND c.statement = r.statement
GROUP BY r.cd_cvm, 1
"""

EXACT_FILERS = """
SELECT statement, ano, COUNT(DISTINCT cd_cvm) AS n FROM (
    SELECT 'DRE' AS statement, CAST(year(CAST(dt_refer AS DATE)) AS INTEGER) AS ano, cd_cvm FROM dfp_dre
    UNION ALL SELECT 'BPP', CAST(year(CAST(dt_refer AS DATE)) AS INTEGER), cd_cvm FROM dfp_bpp
    UNION ALL SELECT 'BPA', CAST(year(CAST(dt_refer AS DATE)) AS INTEGER), cd_cvm FROM dfp_bpa
) GROUP BY 1, 2
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_are_members_with_close_ranks(spark, scale):
    folder = tables_dir(scale)
    values: dict[int, list[float]] = {}
    for ano, roe in duckdb_tables(folder).execute(EXACT_ROE).fetchall():
        if roe is not None and not math.isnan(roe):
            values.setdefault(ano, []).append(roe)
    got = {r.ano: r for r in compare.approx_roe_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for ano, s in values.items():
        s.sort()
        n = len(s)
        assert got[ano].empresas == n
        for q, v in ((0.25, got[ano].q25), (0.5, got[ano].q50), (0.75, got[ano].q75)):
            ranks = [i + 1 for i, x in enumerate(s) if math.isclose(x, v, rel_tol=1e-12)]
            assert ranks, (ano, q, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (ano, q)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_filer_counts_within_five_percent(spark, scale):
    folder = tables_dir(scale)
    exact = {(s, a): n for s, a, n in duckdb_tables(folder).execute(EXACT_FILERS).fetchall()}
    got = {(r.statement, r.ano): r.empresas for r in compare.approx_filer_counts(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
