"""Intermediate tables: where they are written, and how they are removed."""

from __future__ import annotations

import glob
import os
import tempfile
import time

from biasfit.workspace import checkpoint_root, materialize, materialize_by, partitions_for, temporary_tables


def written(spark) -> set[str]:
    folder = f"{checkpoint_root(spark)}/biasfit"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_tables_of_the_block_are_removed(spark, tmp_path):
    kept = materialize(spark.range(3), "kept")
    before, tables = written(spark), len(spark.catalog.listTables())
    with temporary_tables(spark):
        materialize(spark.range(4), "outer")
        with temporary_tables(spark):
            inner = materialize_by(spark.range(100), "by-id", "id", 100)
            assert inner.count() == 100 and len(spark.catalog.listTables()) == tables + 1
        assert len(written(spark) - before) == 1
        named = materialize(spark.range(5), "named", str(tmp_path / "named"))
    assert written(spark) == before and len(spark.catalog.listTables()) == tables
    assert kept.count() == 3 and named.count() == 5


def test_tables_are_removed_after_an_error(spark):
    before = written(spark)
    try:
        with temporary_tables(spark):
            materialize(spark.range(4), "failed")
            raise RuntimeError("made up")
    except RuntimeError:
        pass
    assert written(spark) == before


def test_what_a_write_shuffled_is_removed(spark):
    def shuffled():
        folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{folder}/blockmgr-*/*/shuffle_*"))

    before = shuffled()
    rows = spark.range(1000).groupBy("id").count()
    assert rows.count() == 1000 and shuffled() - before, "the files of a shuffle are not where this test looks"
    before = shuffled()
    tables = [materialize(rows, "counts"), materialize_by(rows, "counts-by-id", "id", 1000)]
    # The files are removed in the background.
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert [table.count() for table in tables] == [1000, 1000]


def test_partitions_follow_the_rows(spark):
    number = "spark.sql.shuffle.partitions"
    before = spark.conf.get(number)
    for rows, expected in [(0, int(before)), (1_000_000_001, 501)]:
        with partitions_for(spark, rows):
            assert int(spark.conf.get(number)) == expected
        assert spark.conf.get(number) == before
