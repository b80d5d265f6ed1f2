"""Jobs on stored archives and ledgers against plain Python over the same rows."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from ledgerlens.plans import deliveries
from ledgerlens.schema import LEDGER_COLUMNS, STATEMENT_TABLES
from tests.compare import assert_same_rows
from tests.conftest import tables_dir
from tests.test_archives_bruteforce import brute_rows

Filing = tuple[str, int, str]


def _integer(text: str | None) -> int | None:
    return int(text) if text is not None and text.strip().isdigit() else None


def delivered(folder: str) -> list[dict]:
    """Rows of the readable members that tell their filing, typed, with the archive's path."""
    rows = []
    for r in brute_rows(folder):
        r |= {"cd_cvm": _integer(r["cd_cvm"]), "versao": _integer(r["versao"]), "vl_conta": float(r["vl_conta"]) if r["vl_conta"] else None}
        if None not in (r["dt_refer"], r["cd_cvm"], r["versao"]):
            rows.append(r)
    return rows


def stored(folder: str) -> list[dict]:
    rows = []
    for s, table in STATEMENT_TABLES.items():
        frame = pd.read_parquet(os.path.join(folder, f"{table}.parquet"), columns=list(LEDGER_COLUMNS))
        frame = frame.astype(object).where(frame.notna(), None)
        rows += [dict(zip(LEDGER_COLUMNS, r), statement=s, path="") for r in frame.itertuples(index=False, name=None)]
    return rows


def newest(rows: list[dict]) -> set[tuple]:
    """Rows of each filing's highest version, from the greatest path, repeats once."""
    best: dict[Filing, tuple[int, str]] = {}
    for r in rows:
        key = (r["statement"], r["cd_cvm"], r["dt_refer"])
        best[key] = max(best.get(key, (-1, "")), (r["versao"], r["path"]))
    return {(r["statement"], *(r[c] for c in LEDGER_COLUMNS)) for r in rows
            if best[r["statement"], r["cd_cvm"], r["dt_refer"]] == (r["versao"], r["path"])}


def amounts(folder: str, rows: set[tuple]) -> tuple[dict, set]:
    """Sums by company, year and concept, and the company-years with an income statement."""
    concepts = pd.read_parquet(os.path.join(folder, "concepts.parquet"))
    known = {(c.statement, c.ds_conta): c.concept for c in concepts.itertuples()}
    place = {c: i + 1 for i, c in enumerate(LEDGER_COLUMNS)}
    sums: dict = defaultdict(lambda: None)
    filed = set()
    for r in rows:
        if r[place["ordem_exerc"]] != "ÚLTIMO":
            continue
        key = (r[place["cd_cvm"]], int(r[place["dt_refer"]][:4]))
        if r[0] == "DRE":
            filed.add(key)
        concept, value = known.get((r[0], r[place["ds_conta"]])), r[place["vl_conta"]]
        if concept and value is not None:
            sums[(*key, concept)] = (sums[(*key, concept)] or 0.0) + value
    return sums, filed


def percent(a: float | None, b: float | None) -> float | None:
    return None if a is None or not b else a / b * 100


def rounded(value: float | None) -> float | None:
    return None if value is None else float(Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP))


def ratios(sums: dict, company: int, year: int) -> dict[str, float | None]:
    at = {c: sums[company, year, c] for c in deliveries.INDICATOR_CONCEPTS}
    expenses, before = at["despesas_adm"], sums[company, year - 1, "lucro_liquido"]
    income = at["lucro_liquido"]
    return {
        "roe": percent(income, at["patrimonio_liquido"]),
        "margem": percent(at["resultado_bruto"], at["receita_financeira"]),
        "eficiencia": percent(None if expenses is None else abs(expenses), at["receitas_operacionais"]),
        "yoy_lucro": None if None in (income, before) else percent(income - before, before),
    }


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return tables_dir(request.param)


def test_newest_filings(spark, folder, tmp_path):
    archives = pd.read_parquet(os.path.join(folder, "archives.parquet"))
    for path, content in zip(archives.path, archives.content):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    rows = [r for r in delivered(folder) if f"dfp_cia_aberta_{r['ano']}" in r["path"]]
    got = deliveries.merge_deliveries(spark, folder, str(tmp_path), str(tmp_path / "merged")).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == newest(stored(folder) + rows)


def test_sector_comparison(spark, folder):
    sums, filed = amounts(folder, newest([r for r in stored(folder) + delivered(folder) if r["statement"] != "BPA"]))
    names = {e.cd_cvm: e.name for e in pd.read_parquet(os.path.join(folder, "entities.parquet"))[["cd_cvm", "name"]].itertuples()}
    rates = dict(pd.read_parquet(os.path.join(folder, "rates.parquet"))[["ano", "rate"]].itertuples(index=False))
    listed = [k for k in filed if k[0] in names]
    roe = {k: ratios(sums, *k)["roe"] for k in listed}

    def growth(company: int, concept: str) -> float | None:
        a, b = (sums[company, y, concept] for y in (2016, 2025))
        return None if a is None or b is None or a <= 0 or b < 0 else ((b / a) ** (1 / 9) - 1) * 100

    expected = []
    for company, year in listed:
        own = ratios(sums, company, year)
        better = sum(r is not None and y == year and r > own["roe"] for (_, y), r in roe.items()) if own["roe"] is not None else None
        expected.append((
            company, names[company], year, rounded(own["roe"]), None if better is None else 1 + better, rounded(own["margem"]),
            rates.get(year), rounded(own["eficiencia"]), *(rounded(growth(company, c)) for c in ("lucro_liquido", "receita_financeira"))))
    assert len(expected) > 10
    got = deliveries.sector_comparison(spark, folder)
    assert_same_rows(got.collect(), expected)
    assert_same_rows(spark.newSession().table("sector_comparison").collect(), expected)


def test_delivery_impact(spark, folder):
    held = stored(folder)
    before, _ = amounts(folder, newest(held))
    after, _ = amounts(folder, newest(held + delivered(folder)))
    years = {k[:2] for k in (*before, *after)}
    expected = []
    for company, year in years:
        old, new = ({k: rounded(v) for k, v in ratios(s, company, year).items()} for s in (before, after))
        expected += [(company, year, k, old[k], new[k]) for k in old if old[k] != new[k]]
    assert expected
    assert_same_rows(deliveries.delivery_impact(spark, folder).collect(), expected)


def test_accepted_deliveries(spark, folder, tmp_path):
    rows = delivered(folder)
    best = {}
    for r in rows:
        key = (r["statement"], r["cd_cvm"], r["dt_refer"], r["versao"])
        best[key] = max(best.get(key, ""), r["path"])
    kept = {(r["statement"], *(r[c] for c in LEDGER_COLUMNS)): r for r in rows
            if best[r["statement"], r["cd_cvm"], r["dt_refer"], r["versao"]] == r["path"]}
    filings: dict = defaultdict(lambda: {"seen": set(), "1": None, "2": None})
    for r in kept.values():
        own = filings[r["cd_cvm"], r["dt_refer"], r["versao"]]
        own["seen"].add(r["statement"])
        account = {"BPA": "1", "BPP": "2"}.get(r["statement"])
        if r["cd_conta"] == account and r["ordem_exerc"] == "ÚLTIMO" and r["vl_conta"] is not None:
            own[account] = (own[account] or 0.0) + r["vl_conta"]
    expected = []
    for key, own in filings.items():
        reasons = [f"sem_{s}" for s in ("BPA", "BPP", "DRE") if s not in own["seen"]]
        if {"BPA", "BPP"} <= own["seen"] and (None in (own["1"], own["2"]) or abs(own["1"] - own["2"]) > 1):
            reasons = ["desbalanceada", *reasons]
        expected.append((*key, own["1"], own["2"], reasons, not reasons))
    target = str(tmp_path / "gate")
    assert_same_rows(deliveries.accept_deliveries(spark, folder, target).collect(), expected)
    accepted = {e[:3] for e in expected if e[-1]}
    assert spark.table("accepted_dre").count() == sum(k[0] == "DRE" and (k[5], k[2], k[3]) in accepted for k in kept)
