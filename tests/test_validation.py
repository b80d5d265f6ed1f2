"""Format validation on made-up rows that each break one rule."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlens.functions.dates import iso_date
from ledgerlens.plans.checks import clean_ledger, keeps_format, validate_ledger, validation_reasons

COLUMNS = ["cnpj_cia", "dt_refer", "versao", "denom_cia", "cd_cvm", "grupo_dfp", "moeda",
           "escala_moeda", "ordem_exerc", "dt_fim_exerc", "cd_conta", "ds_conta", "vl_conta",
           "st_conta_fixa"]
TYPES = {"versao": pa.int32(), "cd_cvm": pa.int64(), "vl_conta": pa.float64()}


def _row(**change):
    base = dict(cnpj_cia="00.000.001/0001-00", dt_refer="2023-12-31", versao=1, denom_cia="BANCO X",
                cd_cvm=1, grupo_dfp="DRE", moeda="REAL", escala_moeda="MIL", ordem_exerc="ÚLTIMO",
                dt_fim_exerc="2023-12-31", cd_conta="3.10", ds_conta="Lucro", vl_conta=1.0,
                st_conta_fixa="S")
    base.update(change)
    return base


ROWS = [
    (_row(), []),
    (_row(ordem_exerc="PENÚLTIMO", dt_fim_exerc="2022-12-31"), []),
    (_row(ordem_exerc="ÃšLTIMO"), ["bad_ordem"]),
    (_row(dt_refer="2023-02-30"), ["bad_date"]),
    (_row(dt_fim_exerc="31/12/2023"), ["bad_date"]),
    (_row(ordem_exerc="PENÚLTIMO"), ["period_mismatch"]),
    (_row(versao=0), ["bad_version"]),
    (_row(cd_cvm=None), ["no_company"]),
    (_row(ds_conta=" \t"), ["no_label"]),
    (_row(vl_conta=None, ds_conta=None, versao=None), ["bad_version", "no_amount", "no_label"]),
    (_row(vl_conta=None, ds_conta=None, versao=None), ["bad_version", "no_amount", "no_label"]),
]


def test_reasons_and_clean_rows(spark):
    folder = tempfile.mkdtemp(prefix="validate-", dir="/tmp")
    schema = pa.schema([(c, TYPES.get(c, pa.string())) for c in COLUMNS])
    table = pa.Table.from_pylist([r for r, _ in ROWS], schema=schema)
    pq.write_table(table, os.path.join(folder, "dfp_dre.parquet"))
    for name in ("dfp_bpp", "dfp_bpa"):
        pq.write_table(schema.empty_table(), os.path.join(folder, f"{name}.parquet"))
    target = tempfile.mkdtemp(prefix="validated-", dir="/tmp")
    bad = validate_ledger(spark, folder, target).collect()
    got = sorted(tuple(r.reasons) for r in bad)
    assert got == sorted(tuple(reasons) for _, reasons in ROWS if reasons)
    assert clean_ledger(spark, target).count() == 2


def test_filter_agrees_with_reasons(spark):
    schema = ", ".join(f"{c} {dict(versao='int', cd_cvm='long', vl_conta='double').get(c, 'string')}" for c in COLUMNS)
    rows = spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r, _ in [*ROWS, (_row(ordem_exerc=None), [])]], schema)
    dated = rows.withColumns({"_refer": iso_date("dt_refer"), "_fim": iso_date("dt_fim_exerc")})
    got = dated.select(keeps_format().alias("kept"), validation_reasons().alias("reasons")).collect()
    assert [r.kept for r in got] == [not r.reasons for r in got]
