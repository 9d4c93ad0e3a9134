"""Effect tables as query results: plain, shrunk, per λ, and the final model.

All fit on the train side of the prepared data. Repeated rows count each
time; null genres is a key of its own; the week is the UTC Monday on or
before the rating date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.functions.grid import DEFAULT_GRID, Grid
from biasfit.functions.sqltext import double_sql
from biasfit.operators.effects import SweepFit, effects_long, fit_sweep
from biasfit.operators.scoring import attach_effects, best_slot, grid_errors, prediction
from biasfit.plans.prepare import Prepared, prepare
from biasfit.plans.summaries import PREPARED_SPLIT_SQL
from biasfit.workspace import materialize

KEY_TYPES = {"item_id": "bigint", "user_id": "bigint", "genres": "string", "week": "date"}


def _item_table(fit: SweepFit, k: int, name: str = "bi") -> DataFrame:
    return fit.items.select("item_id", fit.bi(k).alias(name), F.col("n"))


def item_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Plain film effect ``bi = mean(rating − mu)`` and training rows per film."""
    fit = fit_sweep(prepare(spark, folder).train, Grid.single(0.0), stages=1)
    return _item_table(fit, 0)


def item_effects_shrunk(spark: SparkSession, folder: str) -> DataFrame:
    """Film effect shrunk with λ = 3: ``Σ(rating − mu) / (n + 3)``."""
    fit = fit_sweep(prepare(spark, folder).train, Grid.single(3.0), stages=1)
    return _item_table(fit, 0)


def item_sufficient_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per film ``s = Σ(rating − mu)`` and ``n``, so that ``bi(λ) = s / (n + λ)``."""
    fit = fit_sweep(prepare(spark, folder).train, Grid.single(0.0), stages=1)
    return fit.items.select("item_id", (F.col("sum_r") - F.col("n") * F.lit(fit.mu)).alias("s"), "n")


def _plain(spark: SparkSession, folder: str, stages: int, key: str, name: str) -> DataFrame:
    fit = fit_sweep(prepare(spark, folder).train, Grid.single(0.0), stages=stages)
    table = fit.table({2: "user", 3: "genres", 4: "week"}[stages])
    effect = {2: "bu", 3: "bg", 4: "bw"}[stages]
    return table.select(key, F.col(effect)[0].alias(name), "n")


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Plain user effect after the plain film effect."""
    return _plain(spark, folder, 2, "user_id", "bu")


def genre_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Plain genre-combination effect after film and user effects."""
    return _plain(spark, folder, 3, "genres", "bg")


def week_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Plain review-week effect after film, user and genre effects."""
    return _plain(spark, folder, 4, "week", "bw")


def effects_by_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """All four sequential shrunken effects at every grid value, one row per
    effect, key and ``k``."""
    fit = fit_sweep(prepare(spark, folder).train, DEFAULT_GRID, stages=4)
    return effects_long(fit, len(DEFAULT_GRID))


def chosen_slot(prepared: Prepared, fit: SweepFit, stages: int = 4, unseen_week: str = "null") -> int | None:
    """Grid slot of the smallest λ with the lowest non-null holdout RMSE."""
    errors = materialize(grid_errors(prepared.holdout, fit, (stages,), len(DEFAULT_GRID), unseen_week), "curve")
    row = best_slot(errors, ["stages"]).first()
    return None if row is None or row["k"] is None else int(row["k"])


def effects_at(fit: SweepFit, k: int | None) -> DataFrame:
    """The fitted model at one slot: a ``mu`` row and one row per key of each effect.

    With no slot (no λ scores every holdout row) ``lambda`` and the effect
    values are null.
    """
    lam = None if k is None else fit.grid.lambdas[k]
    keys = list(KEY_TYPES)

    def at(effect: str):
        if k is None:
            return F.lit(None)
        return fit.bi(k) if effect == "bi" else F.col(effect)[k]

    def shaped(df: DataFrame, effect: str, key: str | None, value) -> DataFrame:
        return df.select(
            F.lit(effect).alias("effect"),
            *[(F.col(c) if c == key else F.lit(None)).cast(t).alias(c) for c, t in KEY_TYPES.items()],
            F.lit(lam).cast("double").alias("lambda"),
            value.cast("double").alias("value"),
        )

    spark = fit.items.sparkSession
    parts = [
        shaped(spark.range(1), "mu", None, F.lit(fit.mu)),
        shaped(fit.items, "item", "item_id", at("bi")),
        shaped(fit.users, "user", "user_id", at("bu")),
        shaped(fit.genres, "genres", "genres", at("bg")),
        shaped(fit.weeks, "week", "week", at("bw")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("effect", *keys, "lambda", "value")


def final_model_effects(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The tuned four-effect model written as one table of effects for later
    scoring; ``lambda`` records the chosen shrinkage on every row."""
    prepared = prepare(spark, folder)
    fit = fit_sweep(prepared.train, DEFAULT_GRID, stages=4)
    table = effects_at(fit, chosen_slot(prepared, fit))
    return materialize(table, "final_model", output)


def holdout_predictions(spark: SparkSession, folder: str, unseen_week: str = "null") -> DataFrame:
    """Every holdout row scored by the tuned four-effect model, with its effects.

    With ``unseen_week="zero"``, a week without training rows adds nothing, both
    where λ is chosen and in the predictions.
    """
    prepared = prepare(spark, folder)
    fit = fit_sweep(prepared.train, DEFAULT_GRID, stages=4)
    k = chosen_slot(prepared, fit, unseen_week=unseen_week)
    attached = attach_effects(prepared.holdout, fit, 4, slot=k or 0)
    if k is None:
        values = [F.lit(None).cast("double")] * 5
    else:
        bi = F.expr(f"((_sum_r - _n_i * {double_sql(fit.mu)}) / (_n_i + {double_sql(fit.grid.lambdas[k])}))")
        bw = F.coalesce(F.col("_bw")[0], F.lit(0.0)) if unseen_week == "zero" else F.col("_bw")[0]
        values = [bi, F.col("_bu")[0], F.col("_bg")[0], bw, prediction(fit, k, 4, unseen_week)]
    names = ["bi", "bu", "bg", "bw", "prediction"]
    return attached.select(
        "user_id", "item_id", "rating", "ts", "week", *[v.alias(n) for v, n in zip(values, names)]
    )


def holdout_predictions_unseen_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout predictions in which an unseen week adds nothing, so that none is missing."""
    return holdout_predictions(spark, folder, unseen_week="zero")


# Reference SQL (DuckDB): the plain (λ = 0) sequential effects written out
# stage by stage over the prepared split. ``shrunk_items`` holds bi at λ = 3.
PLAIN_EFFECTS_SQL = PREPARED_SPLIT_SQL + """
, mu AS (
    SELECT avg(rating) AS mu FROM train
), items AS (
    SELECT item_id, (sum(rating) - count(*) * any_value(mu)) / count(*) AS bi,
           sum(rating) - count(*) * any_value(mu) AS s, count(*) AS n
    FROM train, mu GROUP BY item_id
), shrunk_items AS (
    SELECT item_id, (sum(rating) - count(*) * any_value(mu)) / (count(*) + 3) AS bi, count(*) AS n
    FROM train, mu GROUP BY item_id
), users AS (
    SELECT t.user_id, sum(t.rating - mu - i.bi) / count(*) AS bu, count(*) AS n
    FROM train t JOIN items i USING (item_id), mu GROUP BY t.user_id
), genres AS (
    SELECT t.genres, sum(t.rating - mu - i.bi - u.bu) / count(*) AS bg, count(*) AS n
    FROM train t JOIN items i USING (item_id) JOIN users u USING (user_id), mu GROUP BY t.genres
), weeks AS (
    SELECT t.week, sum(t.rating - mu - i.bi - u.bu - g.bg) / count(*) AS bw, count(*) AS n
    FROM train t JOIN items i USING (item_id) JOIN users u USING (user_id)
         JOIN genres g ON g.genres IS NOT DISTINCT FROM t.genres, mu
    GROUP BY t.week
)
"""

ITEM_EFFECTS_SQL = PLAIN_EFFECTS_SQL + "SELECT item_id, bi, n FROM items"
SHRUNK_ITEM_EFFECTS_SQL = PLAIN_EFFECTS_SQL + "SELECT item_id, bi, n FROM shrunk_items"
ITEM_RESIDUAL_SUMS_SQL = PLAIN_EFFECTS_SQL + "SELECT item_id, s, n FROM items"
USER_EFFECTS_SQL = PLAIN_EFFECTS_SQL + "SELECT user_id, bu, n FROM users"
GENRE_EFFECTS_SQL = PLAIN_EFFECTS_SQL + "SELECT genres, bg, n FROM genres"
WEEK_EFFECTS_SQL = PLAIN_EFFECTS_SQL + "SELECT week, bw, n FROM weeks"


# Reference SQL (DuckDB): every effect at every grid value by joining the grid
# as a table, then the holdout error of each tuned model per grid value. The
# genre stage subtracts the plain user effect from ``users``; the curves also
# hold the two variants (genre stage with the shrunken user effect, and an
# unseen week adding 0).
GRID_EFFECTS_SQL = PLAIN_EFFECTS_SQL + """
, grid AS (
    SELECT k, CAST(k AS DOUBLE) / 10 AS lam FROM range(0, 101) AS g(k)
), items_k AS (
    SELECT g.k, i.item_id, i.s / (i.n + g.lam) AS bi FROM items i, grid g
), users_k AS (
    SELECT t.user_id, ik.k, sum(t.rating - mu - ik.bi) / (count(*) + any_value(g.lam)) AS bu
    FROM train t JOIN items_k ik USING (item_id) JOIN grid g ON g.k = ik.k, mu
    GROUP BY t.user_id, ik.k
), genres_k AS (
    SELECT t.genres, ik.k, sum(t.rating - mu - ik.bi - u.bu) / (count(*) + any_value(g.lam)) AS bg
    FROM train t JOIN items_k ik USING (item_id) JOIN users u USING (user_id) JOIN grid g ON g.k = ik.k, mu
    GROUP BY t.genres, ik.k
), genres_k_shrunk AS (
    SELECT t.genres, ik.k, sum(t.rating - mu - ik.bi - uk.bu) / (count(*) + any_value(g.lam)) AS bg
    FROM train t JOIN items_k ik USING (item_id)
         JOIN users_k uk ON uk.user_id = t.user_id AND uk.k = ik.k JOIN grid g ON g.k = ik.k, mu
    GROUP BY t.genres, ik.k
), weeks_k AS (
    SELECT t.week, ik.k, sum(t.rating - mu - ik.bi - uk.bu - gk.bg) / (count(*) + any_value(g.lam)) AS bw
    FROM train t JOIN items_k ik USING (item_id)
         JOIN users_k uk ON uk.user_id = t.user_id AND uk.k = ik.k
         JOIN genres_k gk ON gk.genres IS NOT DISTINCT FROM t.genres AND gk.k = ik.k
         JOIN grid g ON g.k = ik.k, mu
    GROUP BY t.week, ik.k
), scored_k AS (
    SELECT g.k, g.lam, h.rating,
           mu + ik.bi AS p1,
           mu + ik.bi + uk.bu AS p2,
           mu + ik.bi + uk.bu + gk.bg AS p3,
           mu + ik.bi + uk.bu + gk.bg + wk.bw AS p4,
           mu + ik.bi + uk.bu + gs.bg AS p3_shrunk,
           mu + ik.bi + uk.bu + gk.bg + coalesce(wk.bw, 0) AS p4_zero
    FROM holdout h CROSS JOIN grid g CROSS JOIN mu
         LEFT JOIN items_k ik ON ik.item_id = h.item_id AND ik.k = g.k
         LEFT JOIN users_k uk ON uk.user_id = h.user_id AND uk.k = g.k
         LEFT JOIN genres_k gk ON gk.genres IS NOT DISTINCT FROM h.genres AND gk.k = g.k
         LEFT JOIN genres_k_shrunk gs ON gs.genres IS NOT DISTINCT FROM h.genres AND gs.k = g.k
         LEFT JOIN weeks_k wk ON wk.week IS NOT DISTINCT FROM h.week AND wk.k = g.k
), curves AS (
    SELECT name, k, lam, CASE WHEN count(*) FILTER (WHERE p IS NULL) = 0 AND count(*) > 0
                              THEN sqrt(avg((p - rating) * (p - rating))) END AS rmse,
           count(p) AS scored, count(*) FILTER (WHERE p IS NULL) AS unscored
    FROM (SELECT k, lam, rating, 'model_item_tuned' AS name, p1 AS p FROM scored_k
          UNION ALL SELECT k, lam, rating, 'model_user_tuned', p2 FROM scored_k
          UNION ALL SELECT k, lam, rating, 'model_genre_tuned', p3 FROM scored_k
          UNION ALL SELECT k, lam, rating, 'model_week_tuned', p4 FROM scored_k
          UNION ALL SELECT k, lam, rating, 'model_genre_tuned_user_shrunk', p3_shrunk FROM scored_k
          UNION ALL SELECT k, lam, rating, 'model_week_unseen_zero', p4_zero FROM scored_k)
    GROUP BY name, k, lam
), best AS (
    SELECT name, arg_min(k, (rmse, lam)) AS k, arg_min(lam, (rmse, lam)) AS lam, min(rmse) AS rmse
    FROM curves WHERE rmse IS NOT NULL GROUP BY name
), names AS (
    SELECT DISTINCT name, scored, unscored FROM curves
)
"""

EFFECTS_BY_LAMBDA_SQL = GRID_EFFECTS_SQL + """
SELECT 'item' AS effect, item_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS genres, NULL::DATE AS week,
       CAST(k AS INTEGER) AS k, lam AS "lambda", bi AS value FROM items_k JOIN grid USING (k)
UNION ALL
SELECT 'user', NULL, user_id, NULL, NULL, CAST(k AS INTEGER), lam, bu FROM users_k JOIN grid USING (k)
UNION ALL
SELECT 'genres', NULL, NULL, genres, NULL, CAST(k AS INTEGER), lam, bg FROM genres_k JOIN grid USING (k)
UNION ALL
SELECT 'week', NULL, NULL, NULL, week, CAST(k AS INTEGER), lam, bw FROM weeks_k JOIN grid USING (k)
"""

# The slot chosen by the tuned four-effect model, as a one-row CTE (null k when
# no λ scores every holdout row).
CHOSEN_SLOT_CTE = """
, chosen AS (
    SELECT b.k, b.lam FROM (SELECT 1) AS one(x) LEFT JOIN best b ON b.name = 'model_week_tuned'
)
"""

TUNED_PREDICTIONS_SQL = GRID_EFFECTS_SQL + CHOSEN_SLOT_CTE + """
SELECT h.user_id, h.item_id, h.rating, h.ts, h.week, ik.bi, uk.bu, gk.bg, wk.bw,
       mu + ik.bi + uk.bu + gk.bg + wk.bw AS prediction
FROM holdout h CROSS JOIN chosen c CROSS JOIN mu
     LEFT JOIN items_k ik ON ik.item_id = h.item_id AND ik.k = c.k
     LEFT JOIN users_k uk ON uk.user_id = h.user_id AND uk.k = c.k
     LEFT JOIN genres_k gk ON gk.genres IS NOT DISTINCT FROM h.genres AND gk.k = c.k
     LEFT JOIN weeks_k wk ON wk.week IS NOT DISTINCT FROM h.week AND wk.k = c.k
"""

FINAL_MODEL_SQL = GRID_EFFECTS_SQL + CHOSEN_SLOT_CTE + """
SELECT 'mu' AS effect, NULL::BIGINT AS item_id, NULL::BIGINT AS user_id, NULL::VARCHAR AS genres,
       NULL::DATE AS week, c.lam AS "lambda", mu AS value FROM chosen c, mu
UNION ALL
SELECT 'item', i.item_id, NULL, NULL, NULL, c.lam, ik.bi
FROM items i CROSS JOIN chosen c LEFT JOIN items_k ik ON ik.item_id = i.item_id AND ik.k = c.k
UNION ALL
SELECT 'user', NULL, u.user_id, NULL, NULL, c.lam, uk.bu
FROM users u CROSS JOIN chosen c LEFT JOIN users_k uk ON uk.user_id = u.user_id AND uk.k = c.k
UNION ALL
SELECT 'genres', NULL, NULL, g.genres, NULL, c.lam, gk.bg
FROM genres g CROSS JOIN chosen c LEFT JOIN genres_k gk ON gk.genres IS NOT DISTINCT FROM g.genres AND gk.k = c.k
UNION ALL
SELECT 'week', NULL, NULL, NULL, w.week, c.lam, wk.bw
FROM weeks w CROSS JOIN chosen c LEFT JOIN weeks_k wk ON wk.week IS NOT DISTINCT FROM w.week AND wk.k = c.k
"""
