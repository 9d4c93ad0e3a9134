"""Effects on further keys, against pandas."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from biasfit.functions.grid import Grid
from biasfit.operators.effects import fit_added, fit_sweep
from biasfit.operators.scoring import added_effect_errors
from tests import brute
from tests.test_effects import COLUMNS, make_rows

GRID = Grid((0.0, 2.0))


def test_added_effect_follows_the_other_four(spark):
    train, holdout = make_rows(300, 1), make_rows(60, 2)
    holdout = holdout[holdout.user_id.isin(train.user_id) & holdout.item_id.isin(train.item_id)]
    # Films 1 to 3 share a key, film 6 has none.
    key = {1: "a", 2: "a", 3: "a", 4: "b", 5: "c", 6: None}
    keys = {"group": F.expr("CASE WHEN item_id <= 3 THEN 'a' WHEN item_id = 4 THEN 'b' WHEN item_id = 5 THEN 'c' END")}
    fit = fit_sweep(spark.createDataFrame(train, COLUMNS), GRID, stages=4)
    added = fit_added(spark.createDataFrame(train, COLUMNS), fit, keys)
    values = {r["key"]: r["value"] for r in added.collect()}
    errors = {(r["effect"], r["k"]): r["rmse"] for r in added_effect_errors(spark.createDataFrame(holdout, COLUMNS), fit, keys, added).collect()}
    for k, lam in enumerate(GRID.lambdas):
        e = brute.effects(train, lam)

        def four(row):
            genres = row.genres if isinstance(row.genres, str) else None
            return e["mu"] + e["item"][row.item_id] + e["user"][row.user_id] + e["genres"][genres] + e["week"].get(row.week, 0.0)

        left: dict = {}
        for row in train.itertuples(index=False):
            left.setdefault(key[row.item_id], []).append(row.rating - four(row))
        want = {name: sum(rest) / (len(rest) + lam) for name, rest in left.items()}
        assert values.keys() == want.keys()
        for name, value in want.items():
            assert values[name][k] == pytest.approx(value, abs=1e-9)
        off = [four(row) + want[key[row.item_id]] - row.rating for row in holdout.itertuples(index=False)]
        assert errors["group", k] == pytest.approx(math.sqrt(sum(x * x for x in off) / len(off)), abs=1e-9)
        assert errors["none", k] == pytest.approx(brute.rmse(train, holdout, lam, 4, unseen_week="zero"), abs=1e-9)
