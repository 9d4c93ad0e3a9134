"""Scoring rows with fitted effects, and holdout error over the whole grid.

A row is scored by a model when every effect the model needs has the row's
key in training; its prediction is ``mu`` plus those effects, never clipped to
the rating range. RMSE is ``sqrt(mean((prediction − rating)²))`` and is null
when any row is unscored, so a missing effect is never silently skipped. The
option ``unseen_week="zero"`` lets a week without training rows add 0.

One pass over the evaluation rows yields the error of every model prefix
(film; + user; + genres; + week) at every grid slot, aggregated per slot
inside each task before a shuffle of ``tasks × slots`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biasfit.functions.sqltext import double_sql
from biasfit.operators.effects import STAGES, SweepFit
from biasfit.workspace import broadcast_if_small

MODEL_STAGES = {1: "item", 2: "user", 3: "genres", 4: "week"}


def attach_effects(frame: DataFrame, fit: SweepFit, stages: int = 4, slot: int | None = None) -> DataFrame:
    """``frame`` with the effect arrays of the first ``stages`` effects looked up
    by key (left joins; a missing key gives a null array). With ``slot``, the
    arrays hold that grid value alone.

    Film, genre and week tables are broadcast when proven small; the user
    table is joined on ``user_id`` with a shuffle, which AQE splits for hot users.
    """

    def slots(effect: str) -> Column:
        return (F.col(effect) if slot is None else F.array(F.col(effect)[slot])).alias(f"_{effect}")

    out = frame.join(
        broadcast_if_small(fit.items.select("item_id", F.col("sum_r").alias("_sum_r"), F.col("n").alias("_n_i"))),
        "item_id",
        "left",
    )
    if stages >= 2:
        out = out.join(fit.users.select("user_id", slots("bu")), "user_id", "left")
    if stages >= 3:
        g = broadcast_if_small(fit.genres.select(F.col("genres").alias("_g"), slots("bg")))
        out = out.join(g, out["genres"].eqNullSafe(g["_g"]), "left").drop("_g")
    if stages >= 4:
        w = broadcast_if_small(fit.weeks.select(F.col("week").alias("_w"), slots("bw")))
        out = out.join(w, out["week"].eqNullSafe(w["_w"]), "left").drop("_w")
    return out


def _effect_sql(fit: SweepFit, stage: str, k: str, unseen_week: str) -> str:
    """One effect at slot ``k`` (SQL text for an int column or literal)."""
    if stage == "item":
        return f"((_sum_r - _n_i * {double_sql(fit.mu)}) / (_n_i + _lam))"
    col = {"user": "_bu", "genres": "_bg", "week": "_bw"}[stage]
    value = f"{col}[{k}]"
    if stage == "week" and unseen_week == "zero":
        return f"coalesce({value}, 0D)"
    return value


def prediction_sql(fit: SweepFit, stages: int, k: str = "_k", unseen_week: str = "null") -> str:
    """``mu`` plus the first ``stages`` effects at slot ``k``; null if one is missing.

    Expects ``_lam`` (the slot's λ) and the columns of :func:`attach_effects`.
    """
    terms = [double_sql(fit.mu)] + [_effect_sql(fit, s, k, unseen_week) for s in STAGES[:stages]]
    return "(" + " + ".join(terms) + ")"


def prediction(fit: SweepFit, k: int, stages: int, unseen_week: str = "null") -> Column:
    """The prediction at grid slot ``k`` as a column over rows with that slot attached."""
    lam = double_sql(fit.grid.lambdas[k])
    return F.expr(prediction_sql(fit, stages, "0", unseen_week).replace("_lam", lam))


def slot_errors(
    attached: DataFrame, lambdas: tuple[float, ...], predictions: dict, name: str, label: str = "rating"
) -> DataFrame:
    """``<name>, k, lambda, rmse, scored, unscored`` for each of ``predictions`` at each of ``lambdas``.

    ``predictions`` maps what a model is called to its prediction, as SQL text
    over ``attached``, ``_k`` and ``_lam``.
    """
    lam_list = "array(" + ", ".join(double_sql(v) for v in lambdas) + ")"
    paired = attached.select("*", F.expr(f"posexplode({lam_list}) AS (_k, _lam)"))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, pred in enumerate(predictions.values()):
        aggs.append(F.expr(f"count(CASE WHEN {pred} IS NULL THEN 1 END) AS _unscored{i}"))
        aggs.append(F.expr(f"sum(({pred} - {label}) * ({pred} - {label})) AS _sse{i}"))
    totals = paired.groupBy("_k", "_lam").agg(*aggs)
    # All models come out of one row, so the rows are scored once, not once a model.
    errors = [
        F.struct(
            F.lit(model).alias(name),
            F.expr(f"CASE WHEN _unscored{i} = 0 AND _rows > 0 THEN sqrt(_sse{i} / _rows) END").alias("rmse"),
            (F.col("_rows") - F.col(f"_unscored{i}")).alias("scored"),
            F.col(f"_unscored{i}").alias("unscored"),
        )
        for i, model in enumerate(predictions)
    ]
    return totals.select("_k", "_lam", F.inline(F.array(*errors))).select(
        name, F.col("_k").cast("int").alias("k"), F.col("_lam").alias("lambda"), "rmse", "scored", "unscored"
    )


def grid_errors(
    frame: DataFrame,
    fit: SweepFit,
    models: tuple[int, ...] = (1, 2, 3, 4),
    slots: int | None = None,
    unseen_week: str = "null",
    label: str = "rating",
) -> DataFrame:
    """Holdout error of each model prefix at each grid slot.

    Returns ``stages, k, lambda, rmse, scored, unscored``; ``stages`` is the
    number of effects in the model (1 = film only … 4 = all four).

    Each evaluation row is paired with every slot index inside its task
    (``posexplode`` of the λ list) and the squared errors are summed per slot:
    a hash aggregate with one group per slot, so the expression size does not
    grow with the grid and the only shuffle carries ``tasks × slots`` rows.
    """
    size = slots if slots is not None else len(fit.grid)
    predictions = {m: prediction_sql(fit, m, "_k", unseen_week) for m in models}
    return slot_errors(attach_effects(frame, fit, max(models)), fit.grid.lambdas[:size], predictions, "stages", label)


def added_effect_errors(
    frame: DataFrame, fit: SweepFit, keys: dict[str, Column], added: DataFrame, slots: int | None = None
) -> DataFrame:
    """``effect, k, lambda, rmse, scored, unscored``: the four-effect model alone
    (``none``) and with each of the effects that ``fit_added`` returned.

    Weeks and added keys without training rows add nothing.
    """
    attached = attach_effects(frame, fit, 4)
    base = prediction_sql(fit, 4, "_k", unseen_week="zero")
    predictions = {"none": base}
    for i, (name, key) in enumerate(keys.items()):
        table = added.where(F.col("effect") == name).select(F.col("key").alias("_key"), F.col("value").alias(f"_added{i}"))
        attached = attached.withColumn("_own", key.cast("string"))
        same = attached["_own"].eqNullSafe(table["_key"])
        attached = attached.join(broadcast_if_small(table), same, "left").drop("_key", "_own")
        predictions[name] = f"({base} + coalesce(_added{i}[_k], 0D))"
    return slot_errors(attached, fit.grid.lambdas[: slots or len(fit.grid)], predictions, "effect")


def mean_error(frame: DataFrame, mu: float, label: str = "rating") -> DataFrame:
    """RMSE of predicting ``mu`` for every row: ``rmse, scored, unscored``."""
    err = F.lit(mu) - F.col(label)
    return frame.agg(
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.count(F.lit(1)).alias("scored"),
        F.lit(0).cast("bigint").alias("unscored"),
    )


def best_slot(curve: DataFrame, group: list[str]) -> DataFrame:
    """Per group: the lowest non-null RMSE and the smallest λ reaching it
    (exact equality; then the smallest ``k``). Groups whose RMSEs are all null
    give null ``k``, ``lambda`` and ``rmse``."""
    pick = F.min_by(
        F.struct("k", "lambda", "rmse"), F.when(F.col("rmse").isNotNull(), F.struct("rmse", "lambda", "k"))
    ).alias("b")
    if "scored" in curve.columns:
        ranked = curve.groupBy(*group).agg(
            pick, F.first("scored").alias("scored"), F.first("unscored").alias("unscored")
        )
    else:
        ranked = curve.groupBy(*group).agg(pick)
    cols = [*group, F.col("b.k").cast("int").alias("k"), F.col("b.lambda").alias("lambda"), F.col("b.rmse").alias("rmse")]
    if "scored" in curve.columns:
        cols += ["scored", "unscored"]
    return ranked.select(*cols)
