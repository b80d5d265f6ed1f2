"""Analyses on a few made-up ledger lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt


from ledgerlens.plans import analysis, checks
from ledgerlens.schema import LEDGER_SCHEMA, STATEMENT_TABLES

#: Statement, account and label of each concept.
LINES = {
    "lucro_liquido": ("DRE", "3.11", "Lucro"), "patrimonio_liquido": ("BPP", "2.03", "Patrimônio"), "ativo_total": ("BPA", "1", "Ativo"),
    "receita_financeira": ("DRE", "3.01", "Receitas"), "resultado_bruto": ("DRE", "3.03", "Bruto"),
}


def _write(spark, root: str, lines: list[tuple], **tables: tuple[str, list[tuple]]) -> str:
    """Tables below ``root``. A line: company, year, concept, current amount, and optionally prior amount, version, other fields."""
    rows: dict[str, list[dict]] = {s: [] for s in STATEMENT_TABLES}
    for company, year, concept, now, *more in lines:
        prior, version, other = (*more, *(None, 1, {})[len(more):])
        statement, account, label = LINES[concept]
        row = {"cd_cvm": company, "dt_refer": f"{year}-12-31", "versao": version, "cd_conta": account, "ds_conta": label, "escala_moeda": "MIL"}
        rows[statement].append(row | {"ordem_exerc": "ÚLTIMO", "vl_conta": now} | other)
        if prior is not None:
            rows[statement].append(row | {"ordem_exerc": "PENÚLTIMO", "vl_conta": prior})
    for s, table in STATEMENT_TABLES.items():
        filled = [tuple(r.get(f.name) for f in LEDGER_SCHEMA) for r in rows[s]]
        spark.createDataFrame(filled, LEDGER_SCHEMA).write.parquet(f"{root}/{table}.parquet")
    tables["concepts"] = ("statement string, ds_conta string, concept string", [(s, label, c) for c, (s, _, label) in LINES.items()])
    for name, (schema, values) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_nobody_sees_what_was_delivered_later(spark, tmp_path):
    """2020's filing, restated after 2021's was there: the restatement never shows, for 2021 is newer."""
    arrivals = [(2020, 1, "2021-03-31 23:59:59"), (2021, 1, "2022-04-01 00:00:00"), (2020, 2, "2022-08-01 10:00:00"), (2021, 2, "2022-12-31 10:00:00"),
                (2020, 1, "2021-05-01 00:00:00"), (2019, 1, "2022-06-01 00:00:00"), (2022, 7, "2022-06-01 00:00:00")]
    filings = [(1, f"{y}-12-31", v, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)) for y, v, at in arrivals]
    lines = [(1, y, c, amount, None, v) for y, v, income in ((2020, 1, 10.0), (2020, 2, 99.0), (2021, 1, 12.0), (2021, 2, 18.0), (2019, 1, 5.0))
             for c, amount in (("lucro_liquido", income), ("patrimonio_liquido", 100.0))]
    root = _write(spark, str(tmp_path), lines, dfp_filings=("cd_cvm long, dt_refer string, versao int, dt_receb timestamp", filings))
    cutoffs = [dt.date(2021, 3, 30), dt.date(2021, 3, 31), dt.date(2022, 3, 31), dt.date(2022, 4, 1), dt.date(2022, 9, 30), dt.date(2022, 12, 31)]
    got = {r.corte: (r.dt_refer[:4], r.versao, r.roe) for r in analysis.point_in_time_panel(spark, root, cutoffs).collect()}
    assert got == {
        cutoffs[1]: ("2020", 1, 10.0), cutoffs[2]: ("2020", 1, 10.0), cutoffs[3]: ("2021", 1, 12.0), cutoffs[4]: ("2021", 1, 12.0),
        cutoffs[5]: ("2021", 2, 18.0)}
    assert analysis.quarter_ends(2011, 2025)[::59] == [dt.date(2011, 3, 31), dt.date(2025, 12, 31)]


def test_shares_and_changes_within_a_filing(spark, tmp_path):
    root = _write(spark, str(tmp_path), [
        (1, 2020, "receita_financeira", 200.0, 160.0), (1, 2020, "lucro_liquido", -30.0, -20.0), (1, 2020, "lucro_liquido", -30.0, -20.0),
        (1, 2018, "lucro_liquido", 5.0, 0.0), (1, 2020, "ativo_total", 0.0, 1.0), (1, 2020, "patrimonio_liquido", 7.0, None, 1)])
    got = {(r.statement, r.dt_refer[:4], r.cd_conta): (r.participacao, r.variacao) for r in analysis.vertical_horizontal_analysis(spark, root).collect()}
    assert got == {
        ("DRE", "2020", "3.01"): (100.0, 25.0), ("DRE", "2020", "3.11"): (-15.0, 50.0), ("DRE", "2018", "3.11"): (None, None),
        ("BPA", "2020", "1"): (None, -100.0), ("BPP", "2020", "2.03"): (None, None)}


def test_gaps_are_filled_from_the_next_filing_only(spark, tmp_path):
    root = _write(spark, str(tmp_path), [
        (1, 2019, "lucro_liquido", 1.0, 9.0), (1, 2021, "lucro_liquido", 3.0, 2.0), (1, 2022, "lucro_liquido", None, 33.0), (1, 2024, "lucro_liquido", 6.0)])
    got = {r.ano: (r.valor, r.origem) for r in analysis.completed_series(spark, root).collect()}
    assert got == {2018: (9.0, "comparativo"), 2019: (1.0, "proprio"), 2020: (2.0, "comparativo"), 2021: (3.0, "proprio"), 2024: (6.0, "proprio")}


def test_drivers_add_up(spark, tmp_path):
    amounts = {2020: (10.0, 50.0, 100.0), 2021: (30.0, 50.0, 200.0), 2023: (30.0, 60.0, 200.0)}
    root = _write(spark, str(tmp_path), [
        (1, y, c, v) for y, values in amounts.items() for c, v in zip(("lucro_liquido", "patrimonio_liquido", "ativo_total"), values)])
    got = {r.ano: tuple(r)[2:] for r in analysis.roe_drivers(spark, root).collect()}
    # 10 % on assets at leverage 2, then 15 % at leverage 4: of 40 points, 5 * 3 come from profitability and 2 * 12.5 from leverage.
    assert got[2020] == (10.0, 2.0, 20.0, None, None, None)
    assert got[2021] == (15.0, 4.0, 60.0, 40.0, 15.0, 25.0)
    assert got[2023][3:] == (None, None, None)


def test_a_garbled_version_is_not_skipped(spark, tmp_path):
    """Version 3 follows version 2, whose current rows can't be read; 5 follows 3."""
    lines = [(1, 2020, "lucro_liquido", float(v), None, v, {"ordem_exerc": "ÃšLTIMO"} if v == 2 else {}) for v in (1, 2, 3, 5)]
    got = checks.restatement_changes(spark, _write(spark, str(tmp_path), lines)).collect()
    assert [(r.versao, r.versao_anterior, r.variacao) for r in got] == [(5, 3, 2.0)]


def test_a_changed_label_is_drift(spark, tmp_path):
    lines = [(1, 2020, "lucro_liquido", 1.0), (1, 2021, "lucro_liquido", 1.0, None, 1, {"ds_conta": "Resultado"})]
    got = checks.label_drift(spark, _write(spark, str(tmp_path), lines)).collect()
    assert len(got) == 1 and "Resultado" in str(got[0])
