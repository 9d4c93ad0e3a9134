"""The effect of each single genre, where a film belongs to several at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biasfit.workspace import materialize

# The genres are solved for on the driver, which holds a table of one number for every two of them.
MAX_GENRES = 5000


def single_genres(genres: str) -> F.Column:
    """The pieces between bars, each once; empty ones don't count, and null has none."""
    return F.array_distinct(F.filter(F.split(genres, r"\|"), lambda piece: piece != ""))


def single_genre_effects(train: DataFrame, lam: float) -> DataFrame:
    """``genre, effect, n, items``: the effects that together explain the ratings of ``train`` best.

    They minimise the squared errors plus ``lam`` times the squared effects. Ratings are
    first added up by film, then by pairs of genres; only those sums, whose number
    does not grow with the ratings, reach the driver. ``n`` counts ratings, ``items`` films.
    """
    spark = train.sparkSession
    schema = "genre string, effect double, n bigint, items bigint"
    by_film = materialize(
        train.groupBy("item_id", "genres").agg(F.sum("rating").alias("total"), F.count("*").alias("n")), "films-of-genres"
    )
    total, n_rows = by_film.agg(F.sum("total"), F.sum("n")).first()
    films = by_film.withColumn("own", single_genres("genres")).select("item_id", "n", "total", "own", F.explode("own").alias("genre"))
    sums = films.groupBy("genre").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"), F.count_distinct("item_id").alias("items")
    )
    known = sums.orderBy("genre").limit(MAX_GENRES + 1).collect()
    if len(known) > MAX_GENRES:
        raise ValueError(f"more than {MAX_GENRES} genres")
    if not known:
        return spark.createDataFrame([], schema)
    place = {row["genre"]: i for i, row in enumerate(known)}
    together = np.diag(np.full(len(known), float(lam)))
    pairs = films.select("genre", F.explode("own").alias("other"), "n").groupBy("genre", "other").agg(F.sum("n").alias("n"))
    for row in pairs.toLocalIterator():
        together[place[row["genre"]], place[row["other"]]] += row["n"]
    left = np.array([row["total"] - row["n"] * total / n_rows for row in known])
    effects = np.linalg.solve(together, left)
    return spark.createDataFrame([(row["genre"], float(e), row["n"], row["items"]) for row, e in zip(known, effects)], schema)
