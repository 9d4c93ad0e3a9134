"""Recommendations: for every user, the films with the highest predicted rating among those not rated yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.operators.ranking import number_rows
from biasfit.operators.recommend import first_unrated
from biasfit.plans.prepare import catalog_of, load_inputs
from biasfit.plans.scoring import FITTED_HISTORY_SQL, REQUEST_LAMBDA, fit_history
from biasfit.plans.summaries import LATEST_CATALOG_ENTRIES_SQL
from biasfit.workspace import broadcast_if_small, materialize, spread

FILMS_PER_USER = 10


def recommend(ratings: DataFrame, catalog: DataFrame, k: int = FILMS_PER_USER, lam: float = REQUEST_LAMBDA) -> DataFrame:
    """``user_id, rank, item_id, title, prediction`` for the first ``k`` films left to each user.

    Offered are films of the catalog that anyone gave a rating, in the order of
    their film and genres effects (to six decimals, then by id). A film that the
    user has a row for counts as rated, even if its rating is null.
    """
    fit = fit_history(ratings, catalog, lam, stages=3)
    genres = broadcast_if_small(fit.genres.select(F.col("genres").alias("_genres"), F.col("bg")[0].alias("bg")))
    rated = fit.items.select("item_id", fit.bi(0).alias("bi")).join(catalog.select("item_id", "title", "genres"), "item_id")
    films = rated.join(genres, F.col("genres").eqNullSafe(F.col("_genres"))).select(
        "item_id", "title", (F.col("bi") + F.col("bg")).alias("score")
    )
    films = materialize(number_rows(films, [F.round("score", 6).desc(), F.col("item_id")], "place"), "numbered-films")
    users = fit.users.select("user_id", F.col("bu")[0].alias("bu"))
    picked = first_unrated(users, ratings, broadcast_if_small(films.select("item_id", "place")), k)
    return picked.join(broadcast_if_small(films), "place").select(
        "user_id", "rank", "item_id", "title", (F.lit(fit.mu) + F.col("score") + F.col("bu")).alias("prediction")
    )


def recommend_items(spark: SparkSession, folder: str, k: int = FILMS_PER_USER, lam: float = REQUEST_LAMBDA) -> DataFrame:
    """The ten best films left to every user, from the model fitted on the whole history."""
    inputs = load_inputs(spark, folder)
    return recommend(spread(inputs.ratings), catalog_of(inputs), k, lam)


# Reference SQL (DuckDB): every user against every film, without the rated ones.
RECOMMENDED_ITEMS_SQL = FITTED_HISTORY_SQL + f"""
, films AS (
    SELECT item_id, title, i.bi + g.bg AS score
    FROM ({LATEST_CATALOG_ENTRIES_SQL}) c JOIN items i USING (item_id) JOIN genres g ON g.genres IS NOT DISTINCT FROM c.genres
), offered AS (
    SELECT u.user_id, u.bu, f.*,
           row_number() OVER (PARTITION BY u.user_id ORDER BY round(f.score, 6) DESC, f.item_id) AS place
    FROM users u CROSS JOIN films f
    WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.user_id AND r.item_id = f.item_id)
)
SELECT user_id, CAST(place AS INTEGER) AS rank, item_id, title, mu + score + bu AS prediction
FROM offered, mu WHERE place <= {FILMS_PER_USER}
"""
