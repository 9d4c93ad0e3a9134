"""Rating versions against what is known at every single moment."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from biasfit.operators.versions import known_ratings, rating_versions
from biasfit.plans.intake import ingest_rating_drops
from biasfit.plans.versions import as_known, rating_history_as_known
from biasfit.sources.ratings import RATING_SCHEMA

RECEIVED = "file_name string, line_no bigint, arrived_at timestamp_ntz, user_id bigint, item_id bigint, rating double, ts bigint"
DAYS = [dt.datetime(2014, 1, day) for day in range(6, 14)]


def held_at(moment, history, received) -> dict:
    """(user, item, valid_from) -> (valid_to, rating), by merging all that is known at ``moment``."""
    best = {}
    for user, item, rating, ts in history:
        if rating is not None:
            best[user, item, ts] = max(best.get((user, item, ts), (0,)), (0, rating))
    for file, line, arrived, user, item, rating, ts in received:
        if moment is not None and arrived <= moment:
            best[user, item, ts] = max(best.get((user, item, ts), (0,)), (1, arrived, file, line, rating))
    return {
        (u, i, ts): (min((t for v, j, t in best if (v, j) == (u, i) and t > ts), default=None), won[-1])
        for (u, i, ts), won in best.items()
    }


def test_equals_what_is_known_at_each_moment(spark):
    rng = random.Random(7)
    history = [(rng.randint(1, 12), rng.randint(1, 2), rng.choice([None, 1.0, 2.5, 4.0]), rng.randint(0, 6)) for _ in range(60)]
    history += history[:10] + [(99, 1, 3.0, 5), (99, 1, 4.0, 8)]
    received = [
        (f"f{rng.randint(0, 2)}", n, rng.choice(DAYS), rng.randint(1, 14), rng.randint(1, 2), rng.choice([1.0, 2.5, 4.0]), rng.randint(0, 6))
        for n in range(150)
    ]
    frames = spark.createDataFrame(history, RATING_SCHEMA), spark.createDataFrame(received, RECEIVED)
    found = rating_versions(known_ratings(*frames))
    rows = found.collect()
    assert len({(r.user_id, r.item_id, r.valid_from, r.known_from) for r in rows}) == len(rows)
    for moment in [None, *DAYS]:
        known = [
            r for r in rows
            if (r.known_from is None or (moment and r.known_from <= moment)) and (r.known_to is None or not moment or r.known_to > moment)
        ]
        got = {(r.user_id, r.item_id, r.valid_from): (r.valid_to, r.rating) for r in known}
        assert len(got) == len(known) and got == held_at(moment, history, received)
    # A period ends only where something changes.
    follows = {(r.user_id, r.item_id, r.valid_from, r.known_from): (r.valid_to, r.rating) for r in rows}
    assert all(follows.get((r.user_id, r.item_id, r.valid_from, r.known_to)) != (r.valid_to, r.rating) for r in rows if r.known_to)

    on_day = as_known(found, F.lit(3), F.lit(DAYS[2]))
    want = {k: v for k, v in held_at(DAYS[2], history, received).items() if k[2] <= 3 and (v[0] is None or v[0] > 3)}
    assert {(r.user_id, r.item_id, r.ts): r.rating for r in on_day.collect()} == {k: v[1] for k, v in want.items()}


def test_no_rows(spark):
    assert rating_versions(known_ratings(spark.createDataFrame([], RATING_SCHEMA), spark.createDataFrame([], RECEIVED))).count() == 0


def test_latest_state_is_the_merged_history(spark, odd_dir):
    now = rating_history_as_known(spark, odd_dir).where("valid_to IS NULL AND known_to IS NULL")
    merged = ingest_rating_drops(spark, odd_dir)
    columns = ["user_id", "item_id", "rating"]
    got, want = now.select(*columns, F.col("valid_from").alias("ts")), merged.select(*columns, "ts")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 < got.count()
