"""Work folders live below the session's checkpoint folder, one fresh folder per run."""

from __future__ import annotations

from ledgerlens.session import checkpoint_root, is_file, path_exists, work_path


def test_work_paths_are_fresh_and_shared(spark, sf0001):
    root = checkpoint_root(spark)
    assert root.rstrip("/").endswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not path_exists(spark, a)
    assert is_file(spark, f"{sf0001}/dfp_dre.parquet")
    assert not is_file(spark, sf0001)
