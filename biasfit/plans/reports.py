"""Leaderboards and error reports over holdout films.

Leaderboard rows are the distinct ``(title, bi, n)`` triples of holdout rows,
with ``bi`` and ``n`` (training rows) looked up by film id; several films
sharing a title merge only when ``bi`` and ``n`` also match, and a null title
is one value. Ranks keep ties: ``1 +`` the number of rows strictly ahead.

The "lowest rated" list of the original analysis selects the highest films
and only orders them ascending; :func:`top_items_ascending` reproduces it
under an accurate name, while :func:`bottom_items` gives the true lowest.

Error reports have no limit: every distinct ``(film, rating, title, bi, n)``
holdout combination is returned with its rank by absolute error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.functions.grid import DEFAULT_GRID, Grid
from biasfit.operators.effects import fit_sweep
from biasfit.operators.ranking import global_rank, rank_within, top_n
from biasfit.operators.scoring import best_slot, grid_errors
from biasfit.plans.effects import GRID_EFFECTS_SQL, PLAIN_EFFECTS_SQL
from biasfit.plans.prepare import Prepared, prepare
from biasfit.workspace import materialize

BOARD_SIZE = 10
BOARD_COLUMNS = ["title", "bi", "n", "rank"]


def plain_item_effects(prepared: Prepared) -> tuple[float, DataFrame]:
    """``mu`` and the plain film effects ``item_id, bi, n``."""
    fit = fit_sweep(prepared.train, Grid.single(0.0), stages=1)
    return fit.mu, fit.items.select("item_id", fit.bi(0).alias("bi"), "n")


def tuned_item_effects_of(prepared: Prepared) -> tuple[float, DataFrame]:
    """``mu`` and film effects at the λ chosen for the film-only model:
    ``item_id, title, bi, n`` with the film's training title."""
    fit = fit_sweep(prepared.train, DEFAULT_GRID, stages=1)
    errors = materialize(grid_errors(prepared.holdout, fit, (1,), len(DEFAULT_GRID)), "curve")
    row = best_slot(errors, ["stages"]).first()
    titles = prepared.train.groupBy("item_id").agg(F.max("title").alias("title"))
    if row is None or row["k"] is None:
        bi = F.lit(None).cast("double")
    else:
        bi = fit.bi(int(row["k"]))
    effects = fit.items.select("item_id", bi.alias("bi"), "n").join(titles, "item_id", "left")
    return fit.mu, effects.select("item_id", "title", "bi", "n")


def board_rows(holdout: DataFrame, effects: DataFrame) -> DataFrame:
    """Distinct ``(title, bi, n)`` of holdout rows; the title is the holdout row's own."""
    looked_up = holdout.select("item_id", "title").join(effects.select("item_id", "bi", "n"), "item_id", "left")
    return looked_up.select("title", "bi", "n").distinct()


def highest(rows: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    return top_n(rows, "bi", n, descending=True).select(*BOARD_COLUMNS)


def lowest(rows: DataFrame, n: int = BOARD_SIZE) -> DataFrame:
    return top_n(rows, "bi", n, descending=False).select(*BOARD_COLUMNS)


def error_report(holdout: DataFrame, effects: DataFrame, mu: float) -> DataFrame:
    """Every distinct ``(item_id, rating, title, bi, n)`` holdout combination as
    ``title, difference, n, rank``; rows may repeat once the id is dropped."""
    looked_up = holdout.select("item_id", "rating", "title").join(
        effects.select("item_id", "bi", "n"), "item_id", "left"
    )
    rows = looked_up.select("item_id", "rating", "title", "bi", "n").distinct()
    rows = rows.withColumn("difference", F.col("rating") - F.lit(mu) - F.col("bi"))
    ranked = global_rank(rows, F.abs(F.col("difference")), descending=True)
    return ranked.select("title", "difference", "n", "rank")


def top_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest plain film effects among holdout films, ties kept."""
    prepared = prepare(spark, folder)
    _, effects = plain_item_effects(prepared)
    return highest(board_rows(prepared.holdout, effects))


def top_items_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """The triples of :func:`top_items`, ranked from low to high."""
    top = top_items(spark, folder).drop("rank")
    return rank_within(top, "bi", descending=False).select(*BOARD_COLUMNS)


def bottom_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest plain film effects among holdout films, ties kept."""
    prepared = prepare(spark, folder)
    _, effects = plain_item_effects(prepared)
    return lowest(board_rows(prepared.holdout, effects))


def largest_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout ratings ranked by distance from ``mu`` plus the plain film effect."""
    prepared = prepare(spark, folder)
    mu, effects = plain_item_effects(prepared)
    return error_report(prepared.holdout, effects, mu)


def tuned_item_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Film effects at the λ chosen for the film-only model, with titles and counts."""
    _, effects = tuned_item_effects_of(prepare(spark, folder))
    return effects


def top_items_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest tuned film effects among holdout films, ties kept."""
    prepared = prepare(spark, folder)
    _, effects = tuned_item_effects_of(prepared)
    return highest(board_rows(prepared.holdout, effects))


def bottom_items_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """The ten lowest tuned film effects among holdout films, ties kept."""
    prepared = prepare(spark, folder)
    _, effects = tuned_item_effects_of(prepared)
    return lowest(board_rows(prepared.holdout, effects))


def largest_errors_tuned(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout ratings ranked by distance from ``mu`` plus the tuned film effect."""
    prepared = prepare(spark, folder)
    mu, effects = tuned_item_effects_of(prepared)
    return error_report(prepared.holdout, effects, mu)


# Reference SQL (DuckDB) for the reports, over the prepared split and the
# plain film effects; the tuned variants take λ from the film-only tuning curve.
def _board_sql(effects: str, order: str) -> str:
    return f"""
, board AS (
    SELECT DISTINCT h.title, e.bi, e.n FROM holdout h LEFT JOIN {effects} e USING (item_id)
), ranked AS (
    SELECT title, bi, n, CAST(rank() OVER (ORDER BY bi {order} NULLS LAST) AS INTEGER) AS rank FROM board
)
SELECT title, bi, n, rank FROM ranked WHERE rank <= 10
"""


def _errors_sql(effects: str) -> str:
    return f"""
, rows AS (
    SELECT DISTINCT h.item_id, h.rating, h.title, e.bi, e.n FROM holdout h LEFT JOIN {effects} e USING (item_id)
)
SELECT title, rating - mu - bi AS difference, n,
       CAST(rank() OVER (ORDER BY abs(rating - mu - bi) DESC NULLS LAST) AS INTEGER) AS rank
FROM rows, mu
"""


TUNED_ITEMS_CTE = """
, tuned_items AS (
    SELECT i.item_id, i.s / (i.n + b.lam) AS bi, i.n
    FROM items i, (SELECT lam FROM best WHERE name = 'model_item_tuned') b
)
"""

TOP_ITEMS_SQL = PLAIN_EFFECTS_SQL + _board_sql("items", "DESC")
BOTTOM_ITEMS_SQL = PLAIN_EFFECTS_SQL + _board_sql("items", "ASC")
LARGEST_ERRORS_SQL = PLAIN_EFFECTS_SQL + _errors_sql("items")
TUNED_ITEM_EFFECTS_SQL = GRID_EFFECTS_SQL + TUNED_ITEMS_CTE + """
SELECT t.item_id, tt.title, t.bi, t.n
FROM tuned_items t LEFT JOIN (SELECT item_id, max(title) AS title FROM train GROUP BY item_id) tt USING (item_id)
"""
TOP_ITEMS_TUNED_SQL = GRID_EFFECTS_SQL + TUNED_ITEMS_CTE + _board_sql("tuned_items", "DESC")
BOTTOM_ITEMS_TUNED_SQL = GRID_EFFECTS_SQL + TUNED_ITEMS_CTE + _board_sql("tuned_items", "ASC")
LARGEST_ERRORS_TUNED_SQL = GRID_EFFECTS_SQL + TUNED_ITEMS_CTE + _errors_sql("tuned_items")
