"""The ten models of the analysis, their tuning curves and the results table.

Every model is a prefix of the four-effect model. One sweep over the default
grid (λ = k/10, k = 0..100) and one pass over the holdout give the error of
all four prefixes at every λ: the plain models are the ``k = 0`` points, the
fixed model is ``λ = 3``, and each tuned model takes the smallest λ with the
lowest non-null RMSE. Tuned models are chosen on the same holdout that
reports their error, so their scores are optimistic by design;
:func:`inner_tuned_comparison` tunes on an inner split instead.

Each query function takes ``(spark, folder)`` where ``folder`` holds the
``ratings`` and ``movie_lines`` Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.grid import DEFAULT_GRID, Grid
from biasfit.operators.effects import SweepFit, fit_sweep
from biasfit.operators.scoring import best_slot, grid_errors, mean_error
from biasfit.plans.effects import GRID_EFFECTS_SQL, PLAIN_EFFECTS_SQL
from biasfit.plans.prepare import Prepared, inner_split, prepare
from biasfit.workspace import materialize

PLAIN = {1: "model_item", 2: "model_user", 3: "model_genre", 4: "model_week"}
TUNED = {1: "model_item_tuned", 2: "model_user_tuned", 3: "model_genre_tuned", 4: "model_week_tuned"}
FIXED_LAMBDA = 3.0

MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("lambda", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("scored", T.LongType()),
        T.StructField("unscored", T.LongType()),
    ]
)

MODEL_ORDER = [
    "model_mean",
    "model_item",
    "model_item_fixed",
    "model_item_tuned",
    "model_user",
    "model_user_tuned",
    "model_genre",
    "model_genre_tuned",
    "model_week",
    "model_week_tuned",
]


def _model_row(df: DataFrame, name: str, lam) -> DataFrame:
    lam_col = F.lit(lam).cast("double") if not isinstance(lam, F.Column) else lam.cast("double")
    return df.select(
        F.lit(name).alias("model"),
        lam_col.alias("lambda"),
        F.col("rmse").cast("double").alias("rmse"),
        F.col("scored").cast("bigint").alias("scored"),
        F.col("unscored").cast("bigint").alias("unscored"),
    )


def curve(
    prepared: Prepared,
    stages: int,
    grid: Grid = DEFAULT_GRID,
    genre_user: str = "unshrunk",
    unseen_week: str = "null",
    models: tuple[int, ...] | None = None,
) -> tuple[SweepFit, DataFrame]:
    """Fits ``stages`` effects over ``grid`` and scores the holdout for each model
    prefix; the curve (``stages, k, lambda, rmse, scored, unscored``) is written
    once so that every reader shares it."""
    fit = fit_sweep(prepared.train, grid, stages=stages, genre_user=genre_user)
    errors = grid_errors(
        prepared.holdout, fit, models=models or (stages,), slots=len(grid), unseen_week=unseen_week
    )
    return fit, materialize(errors, "curve")


def plain_model(prepared: Prepared, stages: int, lam: float = 0.0) -> DataFrame:
    """A model with all its effects at one fixed λ."""
    _, errors = curve(prepared, stages, Grid.single(lam))
    return errors


def tuned_model(prepared: Prepared, stages: int, **options) -> DataFrame:
    """A model tuned over the default grid: the best slot of its curve."""
    _, errors = curve(prepared, stages, DEFAULT_GRID, **options)
    return best_slot(errors, ["stages"])


def mean_model(prepared: Prepared) -> DataFrame:
    mu = prepared.train.agg(F.avg("rating")).first()[0]
    return _model_row(mean_error(prepared.holdout, float(mu)), "model_mean", None)


# Query functions ----------------------------------------------------------------


def model_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline: the training mean predicts every holdout rating."""
    return mean_model(prepare(spark, folder))


def model_item(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plus the plain film effect."""
    return _model_row(plain_model(prepare(spark, folder), 1), "model_item", 0.0)


def model_item_fixed(spark: SparkSession, folder: str) -> DataFrame:
    """Mean plus the film effect shrunk with λ = 3."""
    return _model_row(plain_model(prepare(spark, folder), 1, FIXED_LAMBDA), "model_item_fixed", FIXED_LAMBDA)


def model_item_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Film effect with λ tuned over the grid on the holdout."""
    best = tuned_model(prepare(spark, folder), 1)
    return _model_row(best, "model_item_tuned", F.col("lambda"))


def model_user(spark: SparkSession, folder: str) -> DataFrame:
    """Plain film and user effects."""
    return _model_row(plain_model(prepare(spark, folder), 2), "model_user", 0.0)


def model_user_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Film and user effects with one tuned λ."""
    return _model_row(tuned_model(prepare(spark, folder), 2), "model_user_tuned", F.col("lambda"))


def model_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Plain film, user and genre-combination effects."""
    return _model_row(plain_model(prepare(spark, folder), 3), "model_genre", 0.0)


def model_genre_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Three effects tuned; the genre stage subtracts the unshrunken user effect."""
    return _model_row(tuned_model(prepare(spark, folder), 3), "model_genre_tuned", F.col("lambda"))


def model_genre_tuned_user_shrunk(spark: SparkSession, folder: str) -> DataFrame:
    """Three effects tuned; the genre stage subtracts the shrunken user effect."""
    best = tuned_model(prepare(spark, folder), 3, genre_user="shrunk")
    return _model_row(best, "model_genre_tuned_user_shrunk", F.col("lambda"))


def model_week(spark: SparkSession, folder: str) -> DataFrame:
    """Plain four-effect model; a holdout week without training rows leaves its rows unscored."""
    return _model_row(plain_model(prepare(spark, folder), 4), "model_week", 0.0)


def model_week_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """All four effects with one tuned λ: the final model of the analysis."""
    return _model_row(tuned_model(prepare(spark, folder), 4), "model_week_tuned", F.col("lambda"))


def model_week_unseen_zero(spark: SparkSession, folder: str) -> DataFrame:
    """The tuned four-effect model where an unseen week adds 0, so every row is scored."""
    best = tuned_model(prepare(spark, folder), 4, unseen_week="zero")
    return _model_row(best, "model_week_unseen_zero", F.col("lambda"))


def all_curves(prepared: Prepared, grid: Grid = DEFAULT_GRID) -> tuple[SweepFit, DataFrame]:
    """The four tuned models' curves from one sweep and one holdout pass."""
    return curve(prepared, 4, grid, models=(1, 2, 3, 4))


def named_curves(errors: DataFrame) -> DataFrame:
    names = F.create_map(*[x for m, n in TUNED.items() for x in (F.lit(m), F.lit(n))])
    return errors.withColumn("model", F.element_at(names, F.col("stages")))


def tuning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout RMSE at every λ for each of the four tuned models (404 rows)."""
    _, errors = all_curves(prepare(spark, folder))
    return named_curves(errors).select("model", F.col("k").cast("int"), "lambda", "rmse")


def best_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen λ and lowest RMSE per tuned model, read from the tuning curves."""
    _, errors = all_curves(prepare(spark, folder))
    best = best_slot(named_curves(errors).select("model", "k", "lambda", "rmse"), ["model"])
    return best.select("model", "k", "lambda", "rmse")


def comparison(prepared: Prepared, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The ten-row results table from one sweep: ``step, model, lambda, rmse, unscored``."""
    if FIXED_LAMBDA not in grid.lambdas:
        grid = Grid(grid.lambdas + (FIXED_LAMBDA,))
    fixed_k = grid.lambdas.index(FIXED_LAMBDA)
    _, errors = all_curves(prepared, grid)
    best = best_slot(errors, ["stages"])
    rows = [mean_model(prepared)]
    for m in (1, 2, 3, 4):
        rows.append(_model_row(errors.where((F.col("stages") == m) & (F.col("k") == 0)), PLAIN[m], 0.0))
        if m == 1:
            at_fixed = errors.where((F.col("stages") == 1) & (F.col("k") == fixed_k))
            rows.append(_model_row(at_fixed, "model_item_fixed", FIXED_LAMBDA))
        rows.append(_model_row(best.where(F.col("stages") == m), TUNED[m], F.col("lambda")))
    table = rows[0]
    for r in rows[1:]:
        table = table.unionByName(r)
    order = F.create_map(*[x for i, n in enumerate(MODEL_ORDER, start=1) for x in (F.lit(n), F.lit(i))])
    return table.select(
        F.element_at(order, F.col("model")).cast("int").alias("step"), "model", "lambda", "rmse", "unscored"
    )


def model_comparison(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The results table of the ten models, in their fixed order. It is written,
    to the new folder ``output`` if given."""
    return materialize(comparison(prepare(spark, folder)), "model-comparison", output)


def inner_tuned(prepared: Prepared, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """λ chosen on an inner split of train (seed 2), then the holdout error at that λ."""
    inner = inner_split(prepared)
    _, inner_errors = all_curves(inner, grid)
    chosen = best_slot(inner_errors, ["stages"]).select("stages", "k", F.col("rmse").alias("inner_rmse"))
    _, outer_errors = all_curves(prepared, grid)
    at_chosen = chosen.join(outer_errors.select("stages", "k", "lambda", "rmse"), ["stages", "k"], "left")
    # Whether a row is scored does not depend on λ, so unscored is known even
    # when the inner split chose no λ.
    unscored = outer_errors.where(F.col("k") == 0).select("stages", "unscored")
    names = F.create_map(*[x for m, n in TUNED.items() for x in (F.lit(m), F.lit(n))])
    return at_chosen.join(unscored, "stages", "left").select(
        F.element_at(names, F.col("stages")).alias("model"),
        F.col("lambda"),
        F.col("inner_rmse"),
        F.col("rmse"),
        F.col("unscored").cast("bigint"),
    )


def model_comparison_inner_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Honest tuning: λ from an inner split of train, error on the holdout."""
    return inner_tuned(prepare(spark, folder))


def _plain_model_sql(name: str, lam: str, stages: int, item_table: str = "items") -> str:
    """Holdout error of a plain model in SQL: a row is scored when every
    effect it needs has its key in train."""
    joins = [f"LEFT JOIN {item_table} i ON i.item_id = h.item_id", "LEFT JOIN users u ON u.user_id = h.user_id",
             "LEFT JOIN genres g ON g.genres IS NOT DISTINCT FROM h.genres", "LEFT JOIN weeks w ON w.week = h.week"]
    terms = ["i.bi", "u.bu", "g.bg", "w.bw"][:stages]
    pred = " + ".join(["mu"] + terms)
    return PLAIN_EFFECTS_SQL + f"""
, scored AS (SELECT h.rating, {pred} AS pred FROM holdout h {' '.join(joins[:stages])}, mu)
SELECT '{name}' AS model, {lam} AS lambda,
       CASE WHEN count(*) FILTER (WHERE pred IS NULL) = 0 AND count(*) > 0
            THEN sqrt(avg((pred - rating) * (pred - rating))) END AS rmse,
       count(pred) AS scored, count(*) FILTER (WHERE pred IS NULL) AS unscored
FROM scored
"""


# Reference SQL (DuckDB) for the plain models.
MEAN_MODEL_SQL = _plain_model_sql("model_mean", "CAST(NULL AS DOUBLE)", 0)
ITEM_MODEL_SQL = _plain_model_sql("model_item", "0.0::DOUBLE", 1)
FIXED_ITEM_MODEL_SQL = _plain_model_sql("model_item_fixed", "3.0::DOUBLE", 1, "shrunk_items")
USER_MODEL_SQL = _plain_model_sql("model_user", "0.0::DOUBLE", 2)
GENRE_MODEL_SQL = _plain_model_sql("model_genre", "0.0::DOUBLE", 3)
WEEK_MODEL_SQL = _plain_model_sql("model_week", "0.0::DOUBLE", 4)


FOUR_TUNED = "('model_item_tuned', 'model_user_tuned', 'model_genre_tuned', 'model_week_tuned')"

TUNING_CURVES_SQL = GRID_EFFECTS_SQL + f"""
SELECT name AS model, CAST(k AS INTEGER) AS k, lam AS lambda, rmse FROM curves WHERE name IN {FOUR_TUNED}
"""

BEST_LAMBDA_SQL = GRID_EFFECTS_SQL + f"""
SELECT n.name AS model, CAST(b.k AS INTEGER) AS k, b.lam AS lambda, b.rmse
FROM (SELECT DISTINCT name FROM curves WHERE name IN {FOUR_TUNED}) n LEFT JOIN best b USING (name)
"""


def _tuned_model_sql(name: str) -> str:
    return GRID_EFFECTS_SQL + f"""
SELECT n.name AS model, b.lam AS lambda, b.rmse, n.scored, n.unscored
FROM names n LEFT JOIN best b USING (name) WHERE n.name = '{name}'
"""


ITEM_TUNED_MODEL_SQL = _tuned_model_sql("model_item_tuned")
USER_TUNED_MODEL_SQL = _tuned_model_sql("model_user_tuned")
GENRE_TUNED_MODEL_SQL = _tuned_model_sql("model_genre_tuned")
WEEK_TUNED_MODEL_SQL = _tuned_model_sql("model_week_tuned")
GENRE_TUNED_USER_SHRUNK_MODEL_SQL = _tuned_model_sql("model_genre_tuned_user_shrunk")
WEEK_UNSEEN_ZERO_MODEL_SQL = _tuned_model_sql("model_week_unseen_zero")


# The results table: each model's own reference SQL, in the fixed order.
MODEL_COMPARISON_SQL = "\nUNION ALL\n".join(
    f"SELECT {step} AS step, model, \"lambda\", rmse, unscored FROM ({sql})"
    for step, sql in enumerate(
        [
            MEAN_MODEL_SQL,
            ITEM_MODEL_SQL,
            FIXED_ITEM_MODEL_SQL,
            ITEM_TUNED_MODEL_SQL,
            USER_MODEL_SQL,
            USER_TUNED_MODEL_SQL,
            GENRE_MODEL_SQL,
            GENRE_TUNED_MODEL_SQL,
            WEEK_MODEL_SQL,
            WEEK_TUNED_MODEL_SQL,
        ],
        start=1,
    )
)
