"""Variants of the models, compared with what the plain queries say."""

from __future__ import annotations

import math

import pytest

from biasfit.plans.effects import holdout_predictions_unseen_zero
from biasfit.plans.models import model_comparison_inner_tuned, model_week_unseen_zero, tuning_curves
from biasfit.plans.summaries import approx_rating_quantile_breaks


def test_predictions_have_the_error_of_their_model(spark, small_dir):
    rows = holdout_predictions_unseen_zero(spark, small_dir).select("rating", "prediction").collect()
    assert all(r.prediction is not None for r in rows)
    rmse = math.sqrt(sum((r.rating - r.prediction) ** 2 for r in rows) / len(rows))
    assert rmse == pytest.approx(model_week_unseen_zero(spark, small_dir).first().rmse)


def test_inner_tuned_errors_lie_on_the_tuning_curves(spark, small_dir):
    curves = {(r.model, r["lambda"]): r.rmse for r in tuning_curves(spark, small_dir).collect()}
    rows = model_comparison_inner_tuned(spark, small_dir).collect()
    assert len(rows) == 4
    for r in rows:
        if r["lambda"] is None:
            assert r.rmse is None
        else:
            assert r.rmse == (None if curves[r.model, r["lambda"]] is None else pytest.approx(curves[r.model, r["lambda"]]))


def test_approximate_quartiles_split_the_ratings_as_named(spark, small_dir):
    ratings = [r.rating for r in spark.read.parquet(f"{small_dir}/ratings.parquet").where("rating is not null").select("rating").collect()]
    rows = approx_rating_quantile_breaks(spark, small_dir).collect()
    assert [r.p for r in rows] == [0.0, 0.25, 0.5, 0.75, 1.0]
    for r in rows:
        below, up_to = (sum(x < r.value for x in ratings), sum(x <= r.value for x in ratings))
        assert below / len(ratings) - 0.01 <= r.p <= up_to / len(ratings) + 0.01
