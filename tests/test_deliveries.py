"""Merging, gating and previewing deliveries, on archives made up for each case."""

from __future__ import annotations

import os
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import deliveries
from ledgerlens.sources.tables import read_ledger
from tests.archive_fixtures import member_text, protect_member, row, standard_archive, write_landing_tables, zip_bytes

LABELS = {"DRE": ("3.10", "Lucro"), "BPP": ("2", "Passivo Total"), "BPA": ("1", "Ativo Total")}


def _archive(year: int, amounts: dict[str, str], code: str = "5", versao: int = 1, members_of: int | None = None) -> bytes:
    """One company's filing with one line of each given statement."""
    def line(s: str, amount: str) -> dict:
        return row("0", year, *LABELS[s], amount, versao=versao, statement=s) | {"CD_CVM": code}

    return zip_bytes({
        f"dfp_cia_aberta_{s}_con_{members_of or year}.csv": member_text([line(s, amount)]) for s, amount in amounts.items()})


def _write_files(folder, archives: dict[str, bytes]) -> str:
    for name, content in archives.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _amounts(rows) -> dict:
    return {(r.statement, r.cd_cvm, r.dt_refer[:4]): (r.versao, r.vl_conta) for r in rows}


@pytest.fixture
def landing(tmp_path):
    """Two versions of one filing, a later copy of the second with another amount, and archives that can't be read."""
    both = {"DRE": "1", "BPP": "2"}
    return _write_files(tmp_path / "landing", {
        "a/dfp_cia_aberta_2024_1.zip": _archive(2024, both, versao=2),
        "b/dfp_cia_aberta_2024_2.zip": _archive(2024, {"DRE": "10"}, versao=2),
        "c/dfp_cia_aberta_2024_3.zip": _archive(2024, {"DRE": "99", "BPP": "99"}, versao=1),
        "d/dfp_cia_aberta_2025_4.zip": _archive(2025, both)[:-30],
        "d/dfp_cia_aberta_2025_5.zip": b"",
        "d/dfp_cia_aberta_2025_6.zip": protect_member(_archive(2025, both), "dfp_cia_aberta_DRE_con_2025.csv"),
        "d/dfp_cia_aberta_2025_7.zip": _archive(2025, {"DRE": "7"}, code="9", members_of=2024),
        "d/dfp_cia_aberta_2025_8.zip": _archive(2025, {"DRE": "8"}, code="x"),
        "e/dfp_cia_aberta_2015_9.zip": b"never opened",
    })


def test_merge_keeps_the_newest_filing(spark, landing, tmp_path):
    root, target = write_landing_tables(str(tmp_path / "tables")), str(tmp_path / "merged")
    expected = {("DRE", 5, "2024"): (2, 10.0), ("BPP", 5, "2024"): (2, 2.0), ("BPP", 5, "2025"): (1, 2.0)}
    first = deliveries.merge_deliveries(spark, root, landing, target).collect()
    assert _amounts(first) == expected and len(first) == len(expected)
    assert sorted(deliveries.merge_deliveries(spark, root, landing, target).collect()) == sorted(first)
    assert spark.table("ledger_dre").count() == 1 and spark.newSession().table("ledger_bpp").count() == 2
    problems = {(r.path[-5], r.statement, r.status) for r in spark.read.parquet(f"{target}/reports/*/problems").collect()}
    assert {("4", s, "corrupt") for s in LABELS} | {("5", s, "missing") for s in LABELS} <= problems
    assert ("6", "DRE", "corrupt") in problems and ("6", "BPA", "missing") in problems
    assert not {p for p in problems if p[0] == "9"}
    assert {r.cd_cvm for r in spark.read.parquet(f"{target}/reports/*/unplaced").collect()} == {"x"}


def test_merge_of_chosen_years_and_statements(spark, landing, tmp_path):
    root, target = write_landing_tables(str(tmp_path / "tables")), str(tmp_path / "merged")
    only = deliveries.merge_deliveries(spark, root, landing, target, years=[2024], statements=["BPP"]).collect()
    assert _amounts(only) == {("BPP", 5, "2024"): (2, 2.0)}


def test_a_stopped_merge_leaves_the_old_tables_and_can_be_repeated(spark, landing, tmp_path, monkeypatch):
    root, target = write_landing_tables(str(tmp_path / "tables")), str(tmp_path / "merged")
    old = deliveries.merge_deliveries(spark, root, landing, target, years=[2025]).collect()
    assert _amounts(old) == {("BPP", 5, "2025"): (1, 2.0)}

    newest = deliveries.newest_filings
    rows_fail = iter([False, True])  # the first of the three tables is written, the second isn't

    def stopped(rows):
        found = newest(rows)
        return found.withColumn("cd_conta", F.raise_error(F.lit("stopped"))) if next(rows_fail, False) else found

    monkeypatch.setattr(deliveries, "newest_filings", stopped)
    with pytest.raises(Exception, match="stopped"):
        deliveries.merge_deliveries(spark, root, landing, target)
    monkeypatch.undo()
    assert sorted(deliveries.merged_ledger(spark, target).collect()) == sorted(old)
    repeated = deliveries.merge_deliveries(spark, root, landing, target).collect()
    fresh = deliveries.merge_deliveries(spark, root, landing, str(tmp_path / "other")).collect()
    assert sorted(repeated) == sorted(fresh) and len(fresh) == 3


def test_statements_are_merged_side_by_side(spark, landing, tmp_path, monkeypatch):
    root, newest, all_three = write_landing_tables(str(tmp_path / "tables")), deliveries.newest_filings, Barrier(3, timeout=60)

    def together(rows):
        all_three.wait()  # fails unless the other two statements come as well
        return newest(rows)

    monkeypatch.setattr(deliveries, "newest_filings", together)
    assert deliveries.merge_deliveries(spark, root, landing, str(tmp_path / "merged")).count() == 3


def test_newest_filings_look_at_all_rows_twice_before_reading_them(spark, sf0001):
    """Once to list the filings and once for repeats."""
    rows, looked_at = read_ledger(spark, sf0001).withColumn("path", F.lit("")), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            looked_at.add(batch.num_rows)
            yield batch

    deliveries.newest_filings(rows.mapInArrow(counted, rows.schema))
    assert looked_at.value == 2 * rows.count() > 0


def test_filings_without_company_or_date_are_left_out(spark, sf0001):
    """Also where all rows are repeats, and where there are none."""
    row = read_ledger(spark, sf0001, ("DRE",)).withColumn("path", F.lit("")).limit(1).localCheckpoint()
    unplaced = [row.withColumn(c, F.lit(None).cast(row.schema[c].dataType)) for c in ("cd_cvm", "dt_refer", "versao")]
    nameless = row.withColumn("ds_conta", F.lit(None).cast("string"))
    rows = row.union(row).union(nameless).union(nameless)
    for frame in unplaced:
        rows = rows.union(frame)
    assert sorted(deliveries.newest_filings(rows).collect(), key=str) == sorted(row.union(nameless).drop("path").collect(), key=str)
    assert deliveries.newest_filings(rows.limit(0)).count() == 0


def test_stored_filings_take_part(spark, sf0001, tmp_path):
    """Without archives, each company and date keeps the highest stored version, repeats once."""
    landing = _write_files(tmp_path / "landing", {"dfp_cia_aberta_2020.zip": b"x"})
    merged = deliveries.merge_deliveries(spark, sf0001, landing, str(tmp_path / "merged"))
    ledger = read_ledger(spark, sf0001)
    best = ledger.groupBy("statement", "cd_cvm", "dt_refer").agg({"versao": "max"}).withColumnRenamed("max(versao)", "versao")
    expected = ledger.join(best, best.columns).select(merged.columns).distinct()
    assert merged.count() == expected.count() and merged.exceptAll(expected).isEmpty()


def test_gate_rejects_whole_filings(spark, tmp_path):
    sound = {"DRE": "1", "BPP": "100.5", "BPA": "100"}
    root = write_landing_tables(str(tmp_path / "tables"), [(f"dfp_cia_aberta_2024_{i}.zip", a) for i, a in enumerate([
        _archive(2024, sound, code="1"),
        _archive(2024, sound | {"BPA": "102"}, code="2"),
        _archive(2024, {"DRE": "1", "BPA": "5"}, code="3"),
        _archive(2024, sound | {"DRE": "a lot"}, code="4"),
        _archive(2024, sound | {"DRE": "NaN", "BPP": ""}, code="6"),
        _archive(2024, sound, code="1"),  # sent twice
        _archive(2024, sound | {"BPA": "100.1"}, code="2"),  # repairs one statement of 2's filing
        _archive(2024, sound, code="none"),
        b"broken",
    ])])
    target = str(tmp_path / "gate")
    for _ in range(2):
        verdicts = {r.cd_cvm: (r.aceita, r.motivos, r.ativo_total, r.passivo_total)
                    for r in deliveries.accept_deliveries(spark, root, target).collect()}
        assert verdicts == {
            1: (True, [], 100.0, 100.5), 2: (True, [], 100.1, 100.5), 3: (False, ["sem_BPP"], 5.0, None),
            4: (False, ["valor_invalido"], 100.0, 100.5), 6: (False, ["desbalanceada", "valor_invalido"], 100.0, None)}
        assert sorted(r.cd_cvm for r in spark.table("accepted_bpa").collect()) == [1, 2]
        rejected = {(r.cd_cvm, r.statement): r.motivos for r in spark.table("rejected_filings").collect()}
        assert len(rejected) == 8 and rejected[3, "DRE"] == ["sem_BPP"]
        assert {r.cd_cvm for r in spark.table("rows_without_filing").collect()} == {"none"}


def test_impact_shows_only_what_changes(spark, sf0001, tmp_path):
    """One new version of a stored filing: only its company's indicators of that year and the next change."""
    ledger = read_ledger(spark, sf0001, ("DRE",)).filter("dt_refer = '2020-12-31' AND ordem_exerc = 'ÚLTIMO'")
    line = ledger.join(spark.read.parquet(f"{sf0001}/concepts.parquet").filter("concept = 'lucro_liquido'"), ["ds_conta"]).first()
    restated = member_text([row(str(line.cd_cvm), 2020, line.cd_conta, line.ds_conta, "12345", versao=9)])
    root = str(tmp_path / "tables")
    write_landing_tables(root, [("dfp_cia_aberta_2020_1.zip", zip_bytes({"dfp_cia_aberta_DRE_con_2020.csv": restated}))])
    for table in ("dfp_dre", "dfp_bpp", "dfp_bpa", "concepts"):
        os.path.exists(f"{root}/{table}.parquet") and os.remove(f"{root}/{table}.parquet")
        os.symlink(f"{sf0001}/{table}.parquet", f"{root}/{table}.parquet")
    rows = deliveries.delivery_impact(spark, root).collect()
    assert {r.cd_cvm for r in rows} == {line.cd_cvm} and {r.ano for r in rows} <= {2020, 2021}
    assert {r.indicador for r in rows if r.ano == 2020} >= {"roe"} and all(r.antes != r.depois for r in rows)
    # The new version has no other line, so the indicators that need them are gone.
    assert all(r.depois is None for r in rows if r.indicador in ("margem", "eficiencia"))


def test_complete_archives_are_accepted_for_what_they_hold(spark, tmp_path):
    root = write_landing_tables(str(tmp_path / "tables"), [("dfp_cia_aberta_2024_1.zip", standard_archive(2024))])
    (verdict,) = deliveries.accept_deliveries(spark, root, str(tmp_path / "gate")).collect()
    assert verdict.motivos == ["desbalanceada"] and verdict.ativo_total == 100.5  # no total of liabilities
