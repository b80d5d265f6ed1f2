"""Archive ingestion on generated ZIPs with awkward or broken contents."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ingest
from ledgerlens.streaming.archives import streaming_ingest
from tests.archive_fixtures import protect_member, standard_archive, write_landing_tables


@pytest.fixture(scope="module")
def landing():
    return write_landing_tables(tempfile.mkdtemp(prefix="landing-", dir="/tmp"))


def test_manifest_counts_files_per_year(spark, landing):
    rows = {r.ano: r for r in ingest.archive_manifest(spark, landing, 2022, 2025).collect()}
    assert (rows[2022].files, rows[2022].present) == (0, False)
    assert (rows[2023].files, rows[2023].nonempty_files, rows[2023].present) == (1, 1, True)
    assert (rows[2025].files, rows[2025].nonempty_files) == (4, 3)


def test_audit_reports_missing_and_corrupt_members(spark, landing):
    rows = {(r.path.rsplit("_", 1)[-1], r.statement): r for r in ingest.zip_member_audit(spark, landing).collect()}
    assert rows[("b1.zip", "DRE")].status == "ok" and rows[("b1.zip", "DRE")].rows == 1
    assert rows[("b1.zip", "DRE")].header.startswith("CNPJ_CIA;DT_REFER")
    assert rows[("b2.zip", "DRE")].rows == 3
    assert rows[("b2.zip", "BPP")].status == "ok" and rows[("b2.zip", "BPP")].rows == 0
    assert rows[("b2.zip", "BPA")].status == "missing"
    assert rows[("b3.zip", "BPP")].status == "missing"
    assert {rows[("b4.zip", s)].status for s in ("DRE", "BPP", "BPA")} == {"corrupt"}
    assert {rows[("b5.zip", s)].status for s in ("DRE", "BPP", "BPA")} == {"missing"}
    assert rows[("b4.zip", "DRE")].rows is None


def test_scan_aligns_columns_and_keeps_text(spark, landing):
    rows = ingest.zip_member_scan(spark, landing).filter(F.col("path").endswith("b2.zip")).collect()
    assert len(rows) == 3
    by_account = {r.cd_conta: r for r in rows}
    odd = by_account["3.10"]
    assert odd.ds_conta == 'Lucro; "ajustado"  '
    assert odd.vl_conta is None
    assert odd.cd_cvm == "000002"
    assert by_account["3.01"].ds_conta == "  Receitas\r\nem duas linhas"
    assert odd.ano == 2024 and odd.statement == "DRE"


def test_scan_skips_unreadable_and_foreign_members(spark, landing):
    df = ingest.zip_member_scan(spark, landing)
    paths = {r.path.rsplit("_", 1)[-1] for r in df.select("path").distinct().collect()}
    assert paths == {"b1.zip", "b2.zip", "b3.zip", "b6.zip"}
    assert df.count() == 3 + 3 + 2 + 3


def test_ingest_filters_entities_and_types(spark, landing):
    target = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    rows = ingest.ingest_filings(spark, landing, target).collect()
    assert {r.cd_cvm for r in rows} == {1, 2}
    assert len(rows) == 3 + 3 + 3
    dre = [r for r in rows if r.cd_conta == "3.10" and r.cd_cvm == 2][0]
    assert dre.vl_conta is None and str(dre.dt_refer) == "2024-12-31" and dre.ano == 2024
    again = ingest.ingest_filings(spark, landing, target).count()
    assert again == len(rows)


def test_duplicate_archives_by_bytes(spark, landing):
    rows = {r.path.rsplit("_", 1)[-1]: r for r in ingest.duplicate_archives(spark, landing).collect()}
    assert set(rows) == {"b1.zip", "b6.zip"}
    assert {r.same_as.rsplit("_", 1)[-1] for r in rows.values()} == {"b1.zip"}
    assert {r.copies for r in rows.values()} == {2}


def test_incremental_ingest_appends_once(spark, landing):
    target = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    first = ingest.incremental_ingest(spark, landing, target).collect()
    # 2025 bank 1 (three statements, from one of the two identical archives),
    # 2024 bank 2 (three DRE lines, one repeated; BPP header only), 2023 bank 3.
    assert len(first) == 3 + 3 + 2
    assert {r.cd_cvm for r in first} == {1, 2, 3}
    second = ingest.incremental_ingest(spark, landing, target).count()
    assert second == 0


def test_streaming_ingest_resumes_without_repeats(spark, landing):
    target = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    first = streaming_ingest(spark, landing, target).count()
    assert first == 3 + 3 + 2
    assert streaming_ingest(spark, landing, target).count() == first


def test_export_round_trip_keeps_text(spark, landing):
    target = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    out = ingest.export_statement_csv(spark, landing, target)
    rows = out.collect()
    assert len(rows) == 3 + 3 + 3
    labels = {r.ds_conta for r in rows}
    assert 'Lucro; "ajustado"  ' in labels
    assert "  Receitas\r\nem duas linhas" in labels or "  Receitas\nem duas linhas" in labels
    scanned = ingest.zip_member_scan(spark, landing).filter(F.col("path").endswith("b2.zip"))
    assert sorted(r.vl_conta or "" for r in scanned.collect()) == sorted(
        r.vl_conta or "" for r in rows if r.statement == "DRE" and r.cd_cvm in ("000002", "2")
    )


def test_schema_inference_types_columns(spark, landing):
    rows = ingest.infer_member_schema(spark, landing).filter(
        F.col("member") == "dfp_cia_aberta_DRE_con_2025.csv"
    ).collect()
    types = {r.column: r.type for r in rows if r.path.endswith("b1.zip")}
    assert types["vl_conta"] == "double"
    assert types["versao"] == "int"
    assert types["dt_refer"] == "date"
    assert types["ds_conta"] == "string"


def test_problem_listing_agrees_with_audit(spark, landing):
    from ledgerlens.sources.archives import member_audit, scan_members
    from ledgerlens.sources.tables import read_table

    archives = read_table(spark, landing, "archives")
    audit = {(r.path, r.statement, r.status) for r in member_audit(archives).collect()
             if r.status != "ok"}
    problems = {(r.path, r.statement, r.problem) for r in scan_members(archives).filter("problem IS NOT NULL").collect()}
    assert problems == audit


def test_protected_members_are_reported_and_others_load(spark, tmp_path):
    """A member that needs a password costs its archive nothing but itself."""
    name = "landing/dfp/2025/dfp_cia_aberta_2025_{}.zip"
    protected = protect_member(standard_archive(2025, code="7"), "dfp_cia_aberta_DRE_con_2025.csv")
    root = write_landing_tables(str(tmp_path / "tables"), [
        (name.format("a"), protected), (name.format("b"), standard_archive(2025, code="1"))])
    audit = {(r.path[-5], r.statement): r.status for r in ingest.zip_member_audit(spark, root).collect()}
    assert [k for k, status in audit.items() if status != "ok"] == [("a", "DRE")] and audit["a", "DRE"] == "corrupt"
    expected = {("BPA", 7), ("BPP", 7), ("DRE", 1), ("BPA", 1), ("BPP", 1)}
    scanned = ingest.zip_member_scan(spark, root).collect()
    assert {(r.statement, int(r.cd_cvm)) for r in scanned} == expected
    ingest.infer_member_schema(spark, root).collect()
    for job in (ingest.incremental_ingest, streaming_ingest):
        target = str(tmp_path / job.__name__)
        assert {(r.statement, r.cd_cvm) for r in job(spark, root, target).collect()} == expected
        reported = spark.read.parquet(f"{target}/problems/*").collect()
        assert [(r.path[-5], r.statement, r.status) for r in reported] == [("a", "DRE", "corrupt")]
    target = str(tmp_path / "ingest")
    assert {(r.statement, r.cd_cvm) for r in ingest.ingest_filings(spark, root, target).collect()} == {
        (s, c) for s, c in expected if c == 1}
    assert spark.read.parquet(f"{target}/_problems").count() == 1


def test_table_overwrite_twice_keeps_one_copy(spark, sf0001):
    from ledgerlens.plans.steps import table_overwrite

    target = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    first = table_overwrite(spark, sf0001, "raw_dre_twice", target).count()
    assert table_overwrite(spark, sf0001, "raw_dre_twice", target).count() == first


def test_member_parsing_keeps_short_records():
    from ledgerlens.sources.archives import _member_batches, parse_member_arrow

    # A made-up member whose second record lacks its last fields.
    data = "A;B;C\r\n1;\"x;y\";3\r\n4;5\r\n\r\n".encode("latin-1")
    rows = [r for b in _member_batches(data) for r in b.to_pylist()]
    assert rows == [{"a": "1", "b": "x;y", "c": "3"}, {"a": "4", "b": "5", "c": None}]
    well_formed = "A;B\r\n\"\";\"São\"\r\n".encode("latin-1")
    assert [r for b in parse_member_arrow(well_formed) for r in b.to_pylist()] == [
        {"a": None, "b": "São"}
    ]
