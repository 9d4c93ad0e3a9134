"""The grid sweep of sequential effects and holdout errors, against pandas."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from biasfit.functions.grid import Grid
from biasfit.operators.effects import effects_long, fit_sweep
from biasfit.operators.scoring import attach_effects, best_slot, grid_errors
from tests import brute

GRID = Grid((0.0, 0.5, 1.0, 3.0, 10.0))
COLUMNS = "user_id bigint, item_id bigint, rating double, genres string, week date"


def make_rows(n: int, seed: int) -> pd.DataFrame:
    rnd = random.Random(seed)
    weeks = [dt.date(2010, 1, 4) + dt.timedelta(days=7 * k) for k in range(6)]
    genres = ["Action", "Action|Comedy", "Comedy|Action", None, "Drama"]
    rows = []
    for _ in range(n):
        item = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6])  # item 1 is hot
        rows.append((rnd.randint(1, 12), item, rnd.choice([0.5, 1.0, 2.5, 3.0, 4.0, 5.0]), genres[item % 5], rnd.choice(weeks)))
    rows.append(rows[0])  # an exact repeat counts twice
    return pd.DataFrame(rows, columns=["user_id", "item_id", "rating", "genres", "week"])


@pytest.fixture(scope="module")
def data(spark):
    train = make_rows(300, 1)
    holdout = make_rows(60, 2)
    holdout = holdout[holdout.user_id.isin(train.user_id) & holdout.item_id.isin(train.item_id)]
    return train, holdout, spark.createDataFrame(train, COLUMNS), spark.createDataFrame(holdout, COLUMNS)


@pytest.mark.parametrize("genre_user", ["unshrunk", "shrunk"])
def test_sweep_matches_formulas(data, genre_user):
    train, _, train_df, _ = data
    fit = fit_sweep(train_df, GRID, stages=4, genre_user=genre_user)
    long = effects_long(fit, len(GRID)).collect()
    for k, lam in enumerate(GRID.lambdas):
        expected = brute.effects(train, lam, genre_user)
        assert fit.mu == pytest.approx(expected["mu"], abs=1e-12)
        got = {"item": {}, "user": {}, "genres": {}, "week": {}}
        for r in long:
            if r["k"] == k:
                key = {"item": r["item_id"], "user": r["user_id"], "genres": r["genres"], "week": r["week"]}[r["effect"]]
                got[r["effect"]][key] = r["value"]
        for effect in got:
            assert got[effect].keys() == expected[effect].keys(), effect
            for key, value in expected[effect].items():
                assert got[effect][key] == pytest.approx(value, abs=1e-9), (effect, key, lam)


def test_item_effect_never_grows_with_lambda(data):
    _, _, train_df, _ = data
    fit = fit_sweep(train_df, GRID, stages=1)
    rows = effects_long(fit, len(GRID)).collect()
    by_item = {}
    for r in sorted(rows, key=lambda r: r["k"]):
        by_item.setdefault(r["item_id"], []).append(abs(r["value"]))
    for values in by_item.values():
        assert all(a >= b - 1e-15 for a, b in zip(values, values[1:]))


def test_grid_errors_match_formulas(data):
    train, holdout, train_df, holdout_df = data
    fit = fit_sweep(train_df, GRID, stages=4)
    errors = grid_errors(holdout_df, fit, (1, 2, 3, 4), len(GRID)).collect()
    assert len(errors) == 4 * len(GRID)
    for r in errors:
        expected = brute.rmse(train, holdout, GRID.lambdas[r["k"]], r["stages"])
        if expected is None:
            assert r["rmse"] is None
        else:
            assert r["rmse"] == pytest.approx(expected, abs=1e-9)
        assert r["scored"] + r["unscored"] == len(holdout)


def test_unseen_keys_leave_rows_unscored(spark, data):
    train, holdout, train_df, _ = data
    extra = holdout.copy()
    extra.loc[extra.index[0], "week"] = dt.date(1999, 1, 4)
    extra_df = spark.createDataFrame(extra, COLUMNS)
    fit = fit_sweep(train_df, GRID, stages=4)
    rows = {r["stages"]: r for r in grid_errors(extra_df, fit, (3, 4), 1).collect()}
    assert rows[4]["rmse"] is None and rows[4]["unscored"] == 1
    assert rows[3]["rmse"] is not None and rows[3]["unscored"] == 0
    zero = grid_errors(extra_df, fit, (4,), 1, unseen_week="zero").collect()[0]
    assert zero["unscored"] == 0
    assert zero["rmse"] == pytest.approx(brute.rmse(train, extra, 0.0, 4, unseen_week="zero"), abs=1e-9)


def test_best_slot_smallest_lambda_of_lowest_rmse(spark):
    curve = spark.createDataFrame(
        [(1, 20, 2.0, 1.0), (1, 10, 1.0, 1.0), (1, 30, 3.0, None), (2, 0, 0.0, None)],
        "stages int, k int, lambda double, rmse double",
    )
    got = {r["stages"]: (r["k"], r["lambda"], r["rmse"]) for r in best_slot(curve, ["stages"]).collect()}
    assert got == {1: (10, 1.0, 1.0), 2: (None, None, None)}


def test_ratings_are_not_shuffled_by_user_again(data, spark):
    _, _, train_df, holdout_df = data
    fit = fit_sweep(train_df, GRID, stages=4)
    plan = fit.users._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Bucketed: true" in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        scored = attach_effects(holdout_df, fit)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the rows to be scored move to where their user's ratings are.
    assert scored.count("Exchange hashpartitioning(user_id") == 1


def test_all_models_are_scored_in_one_pass(data):
    _, _, train_df, holdout_df = data
    fit = fit_sweep(train_df, GRID, stages=4)
    plan = grid_errors(holdout_df, fit, (1, 2, 3, 4))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate posexplode") == 1


def test_a_missing_week_is_a_week_of_its_own(data, spark):
    train, holdout, _, _ = data
    train_df = spark.createDataFrame(train, COLUMNS).withColumn("week", F.when(F.col("week") != dt.date(2010, 1, 4), F.col("week")))
    holdout_df = spark.createDataFrame(holdout, COLUMNS).withColumn("week", F.when(F.col("week") != dt.date(2010, 1, 4), F.col("week")))
    fit = fit_sweep(train_df, GRID, stages=4)
    for r in grid_errors(holdout_df, fit, (4,), len(GRID)).collect():
        assert r["unscored"] == 0
        assert r["rmse"] == pytest.approx(brute.rmse(train, holdout, GRID.lambdas[r["k"]], 4), abs=1e-9)
