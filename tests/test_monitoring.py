"""Weekly errors of a saved model on received ratings, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from biasfit.plans.monitoring import errors_by_arrival


def test_errors_by_arrival(spark):
    effects = "effect string, item_id bigint, user_id bigint, genres string, week date, lambda double, value double"
    monday = dt.date(1970, 1, 5)
    model = spark.createDataFrame(
        [
            ("mu", None, None, None, None, 3.0, 3.0),
            ("item", 10, None, None, None, 3.0, 0.5),
            ("user", None, 1, None, None, 3.0, -0.25),
            ("genres", None, None, "Drama", None, 3.0, 0.125),
            ("week", None, None, None, monday, 3.0, 1.0),
        ],
        effects,
    )
    catalog = spark.createDataFrame([(10, "Drama")], "item_id bigint, genres string")
    early, late = dt.datetime(2014, 1, 12, 23, 59), dt.datetime(2014, 1, 13)
    received = spark.createDataFrame(
        [
            (1, 10, 4.0, 4 * 86400, early),  # all four effects: 4.375
            (2, 10, 4.0, 0, early),  # user and week unknown: 3.625
            (2, 77, 1.0, 0, late),  # nothing known: 3.0
        ],
        "user_id bigint, item_id bigint, rating double, ts bigint, arrived_at timestamp_ntz",
    )
    got = {r["week"]: r for r in errors_by_arrival(received, model, catalog).collect()}
    first, second = got[dt.date(2014, 1, 6)], got[dt.date(2014, 1, 13)]
    assert (first["n"], first["unseen"], second["n"], second["unseen"]) == (2, 1, 1, 1)
    assert first["rmse"] == pytest.approx(math.sqrt((0.375**2 + 0.375**2) / 2))
    assert (first["mean_rmse"], first["bias"]) == pytest.approx((1.0, 0.0))
    assert (second["rmse"], second["mean_rmse"], second["bias"]) == pytest.approx((2.0, 2.0, -2.0))
