"""The watch for announced statements that never arrive, on made-up archives and the stored ones."""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pandas as pd
import pytest

from ledgerlens.schema import STATEMENTS
from ledgerlens.streaming.unmatched import findings, start_watch, unmatched_deliveries_stream
from tests.archive_fixtures import HEADER, member_text, row, zip_bytes
from tests.conftest import tables_dir
from tests.test_archives_bruteforce import brute_rows

START = dt.datetime(2025, 1, 1)
SCHEMA = "path string, modified timestamp, content binary"


def _archive(announced: list[str], delivered: dict[str, list[str]]) -> bytes:
    members = {"dfp_cia_aberta_2024.csv": member_text([row(c, 2024, "", "", "") for c in announced], HEADER[:5])}
    for s, codes in delivered.items():
        members[f"dfp_cia_aberta_{s}_con_2024.csv"] = member_text([row(c, 2024, "1", "x", "1", statement=s) for c in codes])
    return zip_bytes(members)


def test_reports_while_it_runs_and_after_a_restart(spark, tmp_path):
    """Archives land one by one; the stream is stopped and started again after each."""
    landing, target = str(tmp_path / "landing"), str(tmp_path / "watch")
    days = {
        0: _archive([], {"BPA": ["1", "2"]}),
        20: _archive(["1", "2"], {"DRE": ["1"]}),  # 2's assets came in time before, its other statements not yet
        45: _archive(["1", "3"], {"BPP": ["1", "2"]}),
        51: b"broken",  # a day after the wait for 1 and 2
        70: _archive(["2"], {"DRE": ["2"]}),  # too late, and announced again
        90: _archive([], {"DRE": ["9"]}),
    }
    expected = {
        0: set(), 20: set(), 45: set(), 51: {(2, "DRE", 20)}, 70: {(2, "DRE", 20)},
        90: {(2, "DRE", 20), *((3, s, 45) for s in STATEMENTS)},
    }
    for day, content in days.items():
        frame = spark.createDataFrame([(f"{day}.zip", START + dt.timedelta(days=day), content)], SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(landing)
        start_watch(spark.readStream.schema(SCHEMA).parquet(landing), target).awaitTermination()
        rows = findings(spark, target).collect()
        got = [(r.cd_cvm, r.statement, (r.anunciada_em - START).days) for r in rows if r.path is None]
        assert set(got) == expected[day] and len(got) == len(set(got)), day
        assert [r.path for r in rows if r.path] == (["51.zip"] if day >= 51 else [])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_archives(spark, tmp_path, scale):
    folder, wait = tables_dir(scale), dt.timedelta(days=30)
    archives = pd.read_parquet(f"{folder}/archives.parquet")
    announced: dict = {}
    for modified, content in zip(archives.modified, archives.content):
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for name in z.namelist():
            if re.fullmatch(r"dfp_cia_aberta_\d{4}\.csv", name):
                index = pd.read_csv(z.open(name), sep=";", encoding="latin-1", dtype=str)
                for key in index[["CD_CVM", "DT_REFER", "VERSAO"]].dropna().itertuples(index=False, name=None):
                    key = (int(key[0]), key[1], int(key[2]))
                    announced[key] = min(announced.get(key, modified), modified)
    came = defaultdict(set)
    for r in brute_rows(folder):
        if None not in (r["cd_cvm"], r["dt_refer"], r["versao"]):
            came[int(r["cd_cvm"]), r["dt_refer"], int(r["versao"]), r["statement"]].add(r["modified"])
    last = archives.modified.max()
    expected = {(*key, s) for key, at in announced.items() if last > at + wait for s in STATEMENTS
                if not any(abs(t - at) <= wait for t in came[(*key, s)])}
    got = [tuple(r)[:4] for r in unmatched_deliveries_stream(spark, folder, str(tmp_path / "watch")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
