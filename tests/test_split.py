"""Stratified holdout and cold-start repair, against their definitions."""

from __future__ import annotations

import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from biasfit.operators import split
from biasfit.operators.split import assign_sides, cold_start_repair, exact_quantiles, stratified_sample, strata_table
from tests import brute

COLUMNS = "user_id bigint, item_id bigint, rating double, ts bigint"


def make_rows(n: int) -> pd.DataFrame:
    rnd = random.Random(7)
    rows = [
        (rnd.randint(1, 40), rnd.choice([29, 29, 29, 1, 2, 3, 4, 5, 6, 7]), rnd.choice([1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0]), rnd.randint(-5, 10**9))
        for _ in range(n)
    ]
    rows += rows[:25]  # exact repeats
    return pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "ts"])


def as_counter(df: pd.DataFrame) -> Counter:
    return Counter(map(tuple, df[["user_id", "item_id", "rating", "ts"]].itertuples(index=False)))


@pytest.mark.parametrize("bucket_rows", [50_000, 3])
def test_sample_matches_definition(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(split, "BOUNDARY_BUCKET_ROWS", bucket_rows)
    rows = make_rows(700)
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    breaks = exact_quantiles(df, "rating")
    assert breaks == [float(x) for x in pd.Series(rows["rating"]).quantile([0, 0.25, 0.5, 0.75, 1]).tolist()]
    strata = strata_table(df, "rating", 0.1, breaks)
    flagged = stratified_sample(df, strata, breaks, seed=1).toPandas()
    expected = brute.sample(rows)
    assert as_counter(flagged[flagged.sampled]) == as_counter(expected[expected.sampled])
    assert len(flagged) == len(rows)
    got_strata = flagged.groupby("stratum").size().to_dict()
    assert got_strata == {s.stratum: s.rows for s in strata}


def test_repair_moves_rows_with_unseen_keys(spark):
    flagged = spark.createDataFrame(
        [
            (1, 10, 4.0, 1, False),
            (2, 20, 4.0, 1, False),
            (1, 20, 3.0, 2, True),  # both keys seen: stays in holdout
            (3, 10, 3.0, 2, True),  # user 3 unseen: moved
            (1, 30, 3.0, 2, True),  # item 30 unseen: moved
            (1, 30, 3.0, 2, True),  # its repeat is moved too
        ],
        COLUMNS + ", sampled boolean",
    )
    sides = assign_sides(cold_start_repair(flagged)).collect()
    holdout = [(r["user_id"], r["item_id"]) for r in sides if r["side"] == "holdout"]
    moved = sorted((r["user_id"], r["item_id"]) for r in sides if r["moved"])
    assert holdout == [(1, 20)]
    assert moved == [(1, 30), (1, 30), (3, 10)]
    assert len(sides) == 6


def test_prepared_laws(spark, small_dir):
    from biasfit.plans.prepare import prepare

    prepared = prepare(spark, small_dir)
    train, holdout = prepared.train, prepared.holdout
    assert holdout.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert holdout.join(train.select("item_id").distinct(), "item_id", "left_anti").count() == 0
    total = spark.read.parquet(f"{small_dir}/ratings.parquet").where(F.col("rating").isNotNull()).count()
    assert train.count() + holdout.count() == total
    again = prepare(spark, small_dir)
    key = ["user_id", "item_id", "rating", "ts"]
    assert again.holdout.select(*key).exceptAll(holdout.select(*key)).count() == 0
    assert holdout.select(*key).exceptAll(again.holdout.select(*key)).count() == 0


def test_preparing_sorts_no_rows_by_side(spark, small_dir, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from biasfit.plans.prepare import prepare

    def sorts_rows(writer, *columns):
        raise AssertionError("every task would sort, and hold, all its rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts_rows)
    prepared = prepare(spark, small_dir)
    assert prepared.train.count() > 8 * prepared.holdout.count() > 0
    assert {r["side"] for r in prepared.table.select("side").distinct().collect()} == {"train", "holdout"}
