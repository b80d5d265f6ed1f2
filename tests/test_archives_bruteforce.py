"""Archive jobs against a brute-force reading of the stored archives.

The expected rows come from Python's ``csv`` module over every archive in
the deliveries table, independently of the Spark jobs.
"""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile
import zipfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import ingest
from ledgerlens.schema import LEDGER_COLUMNS
from ledgerlens.streaming.archives import streaming_ingest
from tests.conftest import tables_dir

MEMBER = re.compile(r"^dfp_cia_aberta_(BPA|BPP|DRE)_con_(\d{4})\.csv$")


def brute_rows(folder: str) -> list[dict]:
    archives = pd.read_parquet(os.path.join(folder, "archives.parquet"))
    out = []
    for path, modified, content in zip(archives.path, archives.modified, archives.content):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
            members = {n: z.read(n) for n in z.namelist() if MEMBER.match(n)}
        except Exception:
            continue
        for name, data in members.items():
            statement, year = MEMBER.match(name).groups()
            reader = csv.reader(io.StringIO(data.decode("latin-1"), newline=""), delimiter=";")
            header = [h.strip().lower() for h in next(reader, [])]
            for record in reader:
                if not record or record == [""]:
                    continue
                fields = dict(zip(header, record))
                row = {c: (fields.get(c) or None) for c in LEDGER_COLUMNS}
                row.update(path=path, modified=modified, statement=statement, ano=int(year))
                out.append(row)
    return out


def text_key(row) -> tuple:
    return tuple(row[c] for c in ("statement", *LEDGER_COLUMNS))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    return request.param


def test_scan_equals_brute_force(spark, scale):
    folder = tables_dir(scale)
    expected = Counter((r["path"], r["ano"], *text_key(r)) for r in brute_rows(folder))
    got = Counter(
        (r.path, r.ano, r.statement, *[r[c] for c in LEDGER_COLUMNS])
        for r in ingest.zip_member_scan(spark, folder).collect()
    )
    assert got == expected


def _filing(row) -> tuple:
    code = row["cd_cvm"]
    code = int(code) if code is not None and code.strip().isdigit() else None
    versao = int(row["versao"]) if row["versao"] is not None and row["versao"].strip().lstrip("-").isdigit() else None
    return (row["statement"], code, row["dt_refer"], versao)


def _chosen(rows, held, latest: bool) -> Counter:
    by_filing: dict[tuple, list] = {}
    for r in rows:
        key = _filing(r)
        if key in held:
            continue
        by_filing.setdefault(key, []).append(r)
    out = Counter()
    for key, members in by_filing.items():
        order = sorted({(m["modified"], m["path"]) for m in members})
        pick = order[-1] if latest else order[0]
        for m in members:
            if (m["modified"], m["path"]) == pick:
                out[(key[0], key[1], *[m[c] for c in LEDGER_COLUMNS if c != "cd_cvm"])] += 1
    return out


def _as_counter(df) -> Counter:
    cols = [c for c in LEDGER_COLUMNS if c != "cd_cvm"]
    text = df.select(
        "statement", "cd_cvm", *[F.col(c).cast("string").alias(c) if c in ("versao", "vl_conta")
                                 else F.col(c) for c in cols]
    )
    return Counter(tuple(r) for r in text.collect())


def _held(folder: str) -> set:
    out = set()
    for statement, table in (("DRE", "dfp_dre"), ("BPP", "dfp_bpp"), ("BPA", "dfp_bpa")):
        frame = pd.read_parquet(os.path.join(folder, f"{table}.parquet"),
                                columns=["cd_cvm", "dt_refer", "versao"])
        out |= {(statement, int(c), d, int(v)) for c, d, v in frame.itertuples(index=False)}
    return out


def _normalise_expected(expected: Counter, spark) -> Counter:
    # Version and amount text go through the jobs' casts: compare them cast back to text.
    rows = [k for k, n in expected.items() for _ in range(n)]
    cols = ["statement", "cd_cvm", *[c for c in LEDGER_COLUMNS if c != "cd_cvm"]]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'cd_cvm' else 'string'}" for c in cols))
    df = df.withColumn("versao", F.col("versao").try_cast("int").cast("string")).withColumn(
        "vl_conta", F.col("vl_conta").try_cast("double").cast("string")
    )
    return Counter(tuple(r) for r in df.collect())


def test_incremental_ingest_equals_brute_force(spark, scale):
    folder = tables_dir(scale)
    expected = _normalise_expected(_chosen(brute_rows(folder), _held(folder), latest=True), spark)
    target = tempfile.mkdtemp(prefix="incr-", dir="/tmp")
    assert _as_counter(ingest.incremental_ingest(spark, folder, target)) == expected


def test_streaming_ingest_equals_brute_force(spark, scale):
    folder = tables_dir(scale)
    expected = _normalise_expected(_chosen(brute_rows(folder), set(), latest=False), spark)
    target = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    assert _as_counter(streaming_ingest(spark, folder, target)) == expected
