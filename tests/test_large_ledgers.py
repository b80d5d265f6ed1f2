"""Steps that keep a task's share of a ledger small, whatever the ledger's size."""

from __future__ import annotations

import pytest

from ledgerlens.plans import checks, indicators, repair, steps


@pytest.fixture
def no_guessed_broadcasts(spark):
    """Small test tables are joined as large ones are."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, old)


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_latest_versions_do_not_shuffle_rows(spark, sf001, no_guessed_broadcasts):
    rows = checks.latest_versions(checks.read_ledger(spark, sf001), row_key=checks.ROW_KEY, distinct=False)
    assert "SortMergeJoin" not in _plan(rows)


def test_latest_ledger_is_written_per_statement(spark, sf001, tmp_path):
    checks.latest_version_ledger(spark, sf001, str(tmp_path))
    assert all((tmp_path / f"statement={s}" / "_SUCCESS").exists() for s in checks.STATEMENTS)


def test_csv_outputs_are_compressed(spark, sf001, tmp_path):
    steps.csv_sink(spark, sf001, str(tmp_path))
    files = list(tmp_path.glob("statement=*/part-*"))
    assert files and all(f.name.endswith(".csv.gz") for f in files)


def test_validated_rows_are_written_per_statement(spark, sf001, tmp_path):
    checks.validate_ledger(spark, sf001, str(tmp_path))
    assert len(list(tmp_path.glob("outcome=*/statement=*/_SUCCESS"))) == 2 * len(checks.STATEMENTS)


def test_labels_are_folded_once_each(spark, sf001):
    files = repair.label_spelling_suggestions(spark, sf001).inputFiles()
    assert files and not [f for f in files if "/dfp_" in f]


def test_pieces_of_labels_are_not_shuffled(spark, sf001, no_guessed_broadcasts):
    plan = _plan(repair.label_spelling_suggestions(spark, sf001))
    assert "piece#" in plan and not [x for x in plan.splitlines() if "Exchange hash" in x and "piece#" in x]


def test_repeated_lines_do_not_shuffle_unique_rows(spark, sf001, no_guessed_broadcasts):
    assert "SortMergeJoin" not in _plan(checks.repeated_lines(spark, sf001))


def test_label_drift_bounds_partitions(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(checks.label_drift(spark, sf001))


def test_comparatives_bound_partitions(spark, sf001):
    assert "REPARTITION_BY_NUM" in _plan(checks.comparative_consistency(spark, sf001))


def test_latest_panel_does_not_shuffle_rows(spark, sf001, no_guessed_broadcasts):
    assert "SortMergeJoin" not in _plan(indicators.concept_panel_latest(spark, sf001))
