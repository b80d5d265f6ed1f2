"""Wrong charsets and near-miss labels, on worked examples and against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pandas as pd
import pytest

from ledgerlens.functions.labels import fold_label
from ledgerlens.plans.repair import label_spelling_suggestions, repair_garbled_text, ungarbled
from ledgerlens.schema import LEDGER_COLUMNS, STATEMENT_TABLES
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


def _plain(text: str | None) -> str | None:
    """The restored text, or None where ``text`` isn't damaged."""
    if text is None or text.isascii():
        return None
    try:
        return text.encode("windows-1252").decode("utf-8")
    except UnicodeError:
        return None


def test_only_damaged_text_changes(spark):
    # The garbled ones are sound words, garbled here on purpose.
    garbled = [x.encode().decode("windows-1252") for x in ("ÚLTIMO", "Açúcar – ‘doce’", "€ 5", "Lucro Líquido", "ÿ")]
    sound = ["ÚLTIMO", "Período", "Peri\u0301odo", " edge ", "plain", "", None, "\ufffdLTIMO", "Ã", "Ãš\u0081", "漢字", "Ãšé", "\u0081"]
    frame = spark.createDataFrame([(x,) for x in garbled + sound], "t string").coalesce(1)
    got = [r[0] for r in frame.select(ungarbled("t")).collect()]
    assert got == ["ÚLTIMO", "Açúcar – ‘doce’", "€ 5", "Lucro Líquido", "ÿ"] + [None] * len(sound)
    assert got == [_plain(x) for x in garbled + sound]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_repaired_tables(spark, tmp_path, scale):
    folder = tables_dir(scale)
    expected = []
    for s, table in STATEMENT_TABLES.items():
        frame = pd.read_parquet(os.path.join(folder, f"{table}.parquet"), columns=list(LEDGER_COLUMNS)).astype(object)
        for row in frame.where(frame.notna(), None).itertuples(index=False, name=None):
            new = [_plain(v) if isinstance(v, str) else None for v in row]
            values = [v if n is None else n for v, n in zip(row, new)]
            expected.append((s, *values, any(n is not None for n in new), any("\ufffd" in v for v in values if isinstance(v, str))))
    got = repair_garbled_text(spark, folder, str(tmp_path / "repaired"))
    rows = [tuple(r) for r in got.collect()]
    assert sorted(map(repr, rows)) == sorted(map(repr, expected)) and any(r[-2] for r in rows)
    assert spark.table("repaired_bpa").count() == sum(r[0] == "BPA" for r in expected)


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _suggestions(uses: dict[tuple[str, str], set], concepts: list[tuple[str, str, str]], most: int = 3) -> list[tuple]:
    known = {(s, label) for s, label, _ in concepts}
    out = []
    for (statement, label), companies in uses.items():
        if (statement, label) in known:
            continue
        form, best = fold_label(label), {}
        for s, spelling, concept in concepts:
            other = fold_label(spelling)
            if s == statement and abs(len(form) - len(other)) <= most and (d := _distance(form, other)) <= most:
                best[concept] = min(best.get(concept, (d, spelling)), (d, spelling))
        out += [(statement, label, concept, spelling, d, len(companies)) for concept, (d, spelling) in best.items()]
    return out


@pytest.mark.parametrize("edits", [1, 3, 6])
def test_suggestions_match_all_comparisons(spark, sf001, edits):
    uses = defaultdict(set)
    for s, table in STATEMENT_TABLES.items():
        for r in pd.read_parquet(f"{sf001}/{table}.parquet", columns=["ds_conta", "cd_cvm"]).drop_duplicates().itertuples():
            if isinstance(r.ds_conta, str):
                uses[s, r.ds_conta].add(r.cd_cvm)
    concepts = list(pd.read_parquet(f"{sf001}/concepts.parquet")[["statement", "ds_conta", "concept"]].itertuples(index=False, name=None))
    expected = _suggestions(uses, concepts, edits)
    assert expected
    assert_same_rows(label_spelling_suggestions(spark, sf001, edits).collect(), expected)


def test_suggestions_for_short_and_shifted_labels(spark, tmp_path):
    concepts = [("DRE", "Lucro do Período", "a"), ("DRE", "Lucro no Período", "a"), ("DRE", "abc", "b"), ("DRE", "", "c"), ("BPP", "Lucro", "d")]
    labels = ["lucro período", "LUCRO  DO  PERIODO ", "xxlucro do periodox", "Lucro do Períodos a", "ab", "xbcd", "abcdefg", "ä", "Lucro", "zzz", None, "abc"]
    root = str(tmp_path)
    columns = {c: None for c in LEDGER_COLUMNS}
    base = spark.createDataFrame([(x, i) for i, x in enumerate(labels)], "ds_conta string, cd_cvm long")
    from ledgerlens.schema import LEDGER_SCHEMA
    from pyspark.sql import functions as F

    full = base.select(*(F.col(f.name) if f.name in ("ds_conta", "cd_cvm") else F.lit(columns[f.name]).cast(f.dataType).alias(f.name)
                         for f in LEDGER_SCHEMA))
    full.write.parquet(f"{root}/dfp_dre.parquet")
    for table in ("dfp_bpp", "dfp_bpa"):
        full.limit(0).write.parquet(f"{root}/{table}.parquet")
    spark.createDataFrame(concepts, "statement string, ds_conta string, concept string").write.parquet(f"{root}/concepts.parquet")
    uses = {("DRE", x): {i} for i, x in enumerate(labels) if x is not None}
    expected = _suggestions(uses, concepts)
    assert len(expected) > 8
    assert_same_rows(label_spelling_suggestions(spark, root).collect(), expected)
