"""Films left to each user, against a plain search through all films."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from biasfit.operators.ranking import number_rows
from biasfit.operators.recommend import first_unrated
from biasfit.plans.recommendations import recommend


def test_first_unrated_equals_a_search(spark):
    rnd = random.Random(3)
    films = list(range(1, 31))
    # User 0 rated nothing that is offered, user 1 everything, user 2 all but the last film.
    rated = {0: {99}, 1: set(films), 2: set(films[:-1])} | {u: set(rnd.sample(films, rnd.randint(1, 29))) for u in range(3, 40)}
    place = {film: at for at, film in enumerate(rnd.sample(films, len(films)), start=1)}
    pairs = [(u, film) for u, seen in rated.items() for film in seen] * 2  # repeated rows count once
    got = first_unrated(
        spark.createDataFrame([(u,) for u in rated], "user_id bigint"),
        spark.createDataFrame(pairs, "user_id bigint, item_id bigint"),
        spark.createDataFrame(list(place.items()), "item_id bigint, place bigint"),
        k=5,
    )
    found = {(r["user_id"], r["rank"], r["place"]) for r in got.collect() if r["place"] <= len(films)}
    want = set()
    for user, seen in rated.items():
        left = sorted(place[film] for film in films if film not in seen)[:5]
        want |= {(user, rank, at) for rank, at in enumerate(left, start=1)}
    assert found == want


def test_number_rows_is_gapless_over_ranges(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("score")).repartition(5)
    numbered = number_rows(rows, [F.desc("score"), F.col("id")], "place").collect()
    assert [r["place"] for r in sorted(numbered, key=lambda r: (-r["score"], r["id"]))] == list(range(1, 1001))


def test_null_ratings_and_unlisted_films(spark):
    ratings = spark.createDataFrame(
        [
            (1, 10, 5.0, 0),
            (1, 11, None, 0),  # seen by user 1, though without a rating
            (2, 11, 4.0, 0),
            (2, 12, 1.0, 0),
            (3, 99, 3.0, 0),  # no catalog entry: never offered
            (4, 10, None, 0),  # no rating at all: not a user to serve
        ],
        "user_id bigint, item_id bigint, rating double, ts bigint",
    )
    catalog = spark.createDataFrame(
        [(10, "Same", "Drama"), (11, "Same", "Drama"), (12, "Other", "Drama"), (13, "Unrated", "Drama")],
        "item_id bigint, title string, genres string",
    )
    got = recommend(ratings, catalog).orderBy("user_id", "rank").collect()
    assert [(r["user_id"], r["rank"], r["item_id"]) for r in got] == [(1, 1, 12), (2, 1, 10), (3, 1, 10), (3, 2, 11), (3, 3, 12)]
