"""Streaming jobs: restart from the checkpoint without double counting."""

from __future__ import annotations

import os
import tempfile

import pandas as pd

from ledgerlens.streaming.receipts import filing_receipts_stream
from tests.compare import assert_same_rows, duckdb_tables
from tests.conftest import tables_dir

MONTHLY_SQL = """
SELECT CAST(date_trunc('month', CAST(timezone('UTC', dt_receb) AS DATE)) AS DATE) AS mes,
       COUNT(*) AS entregas, COUNT(DISTINCT cd_cvm) AS empresas
FROM dfp_filings GROUP BY 1
"""


def test_receipts_restart_does_not_double_count(spark):
    # The index arrives in two parts; the second part lands after a restart.
    source = tables_dir("sf0.01")
    index = pd.read_parquet(os.path.join(source, "dfp_filings.parquet"))
    landing = tempfile.mkdtemp(prefix="index-", dir="/tmp")
    table = os.path.join(landing, "dfp_filings.parquet")
    os.makedirs(table)
    half = len(index) // 2
    index.iloc[:half].to_parquet(os.path.join(table, "part-0.parquet"), index=False,
                                 coerce_timestamps="us")
    target = tempfile.mkdtemp(prefix="receipts-", dir="/tmp")
    first = filing_receipts_stream(spark, landing, target).collect()
    assert sum(r.entregas for r in first) == half
    index.iloc[half:].to_parquet(os.path.join(table, "part-1.parquet"), index=False,
                                 coerce_timestamps="us")
    second = filing_receipts_stream(spark, landing, target)
    again = filing_receipts_stream(spark, landing, target)
    expected = duckdb_tables(source).execute(MONTHLY_SQL).fetchall()
    assert_same_rows(second.select("mes", "entregas", "empresas").collect(), expected, "restart")
    assert_same_rows(again.select("mes", "entregas", "empresas").collect(), expected, "rerun")
