"""Leaderboard ranks with ties, and the unbounded global rank."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biasfit.operators.ranking import global_rank, top_n


def test_top_n_keeps_ties(spark):
    values = [5.0, 4.0, 4.0, 3.0, 2.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = sorted((r["v"], r["rank"]) for r in top_n(df, "v", 2).collect())
    assert got == [(4.0, 2), (4.0, 2), (5.0, 1)]
    low = sorted((r["v"], r["rank"]) for r in top_n(df, "v", 1, descending=False).collect())
    assert low == [(2.0, 1)]


def test_global_rank_counts_rows_strictly_ahead(spark):
    rnd = random.Random(3)
    values = [rnd.choice([-2.5, -1.0, 0.0, 0.25, 1.0, 3.0]) + rnd.random() * (rnd.random() < 0.5) for _ in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    got = {r["id"]: r["rank"] for r in global_rank(df, F.abs(F.col("v")), descending=True).collect()}
    for i, v in enumerate(values):
        assert got[i] == 1 + sum(abs(w) > abs(v) for w in values)


def test_global_rank_single_value(spark):
    df = spark.createDataFrame([(1, 2.0), (2, 2.0)], "id int, v double")
    assert {r["rank"] for r in global_rank(df, F.col("v")).collect()} == {1}
