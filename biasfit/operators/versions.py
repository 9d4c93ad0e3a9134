"""Ratings on two time axes: when each one held, and when that was known.

A rating of a film by a user holds until the same user rates the film again. What
is known of this changes as ratings arrive late. Of ``n`` ratings of one pair, each
arrival opens at most one period and closes at most one other, so the result grows
with the ratings, not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biasfit.workspace import materialize

PAIR = ["user_id", "item_id"]
VERSION_SCHEMA = (
    "user_id bigint, item_id bigint, valid_from bigint, valid_to bigint, rating double, "
    "known_from timestamp_ntz, known_to timestamp_ntz"
)
# Stands for "known from the start": before any arrival in microseconds.
START = -(1 << 63)


def known_ratings(history: DataFrame, received: DataFrame) -> DataFrame:
    """``user_id, item_id, ts, known_from, rating``: what became known of a pair's rating at ``ts``, once for each arrival.

    Rows of ``history`` with a rating are known from the start (null). Of several
    that became known together, the greatest rating of the history or the last
    line of the last file counts, as when received ratings are merged.
    """
    old = history.where("rating IS NOT NULL").groupBy(*PAIR, "ts").agg(F.max("rating").alias("rating"))
    new = received.groupBy(*PAIR, "ts", "arrived_at").agg(F.max(F.struct("file_name", "line_no", "rating"))["rating"].alias("rating"))
    return old.withColumn("known_from", F.lit(None).cast("timestamp_ntz")).unionByName(
        new.withColumnRenamed("arrived_at", "known_from")
    )


def periods_of(ts: int, known: list[tuple[int, float]], later: list[tuple[int, int]]) -> Iterator[tuple]:
    """``valid_to, rating, known_from, known_to`` of a pair's rating at ``ts``, latest knowledge last.

    ``known`` has the moments at which a rating for ``ts`` became known, in order.
    ``later`` has the pair's later times that can end it, as (known from, time): the
    nearest one last, and each known earlier than the one after it. It is brought up to date for
    the next smaller ``ts``.
    """
    first = known[0][0]
    ends = {}
    while later and later[-1][0] > first:
        moment, end = later.pop()
        ends[moment] = end
    valid_to = later[-1][1] if later else None
    if later and later[-1][0] == first:
        later.pop()
    later.append((first, ts))

    ratings = dict(known)
    rating, since = known[0][1], first
    for moment in sorted((ratings.keys() | ends.keys()) - {first}):
        now = ends.get(moment, valid_to), ratings.get(moment, rating)
        if now != (valid_to, rating):
            yield valid_to, rating, since, moment
            (valid_to, rating), since = now, moment
    yield valid_to, rating, since, None


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Periods of rows that are in order of pair, falling ``ts`` and arrival."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            moments = batch.column("known_from").cast(pa.int64()).fill_null(START)
            yield from zip(*(batch.column(c).to_pylist() for c in (*PAIR, "ts")), moments.to_pylist(), batch.column("rating").to_pylist())

    def periods() -> Iterator[tuple]:
        for pair, of_pair in groupby(rows(), key=itemgetter(0, 1)):
            later: list[tuple[int, int]] = []
            for ts, same in groupby(of_pair, key=itemgetter(2)):
                for valid_to, rating, since, until in periods_of(ts, [row[3:] for row in same], later):
                    yield *pair, ts, valid_to, rating, None if since == START else since, until

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64()] * 4 + [pa.float64()] + [pa.int64()] * 2
        columns = [pa.array(values, type=t) for values, t in zip(zip(*found), types)]
        columns[5:] = [c.cast(pa.timestamp("us")) for c in columns[5:]]
        return pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in VERSION_SCHEMA.split(", ")])

    found = []
    for period in periods():
        found.append(period)
        if len(found) == 10_000:
            yield batch_of(found)
            found = []
    if found:
        yield batch_of(found)


def rating_versions(known: DataFrame) -> DataFrame:
    """``user_id, item_id, rating, valid_from, valid_to, known_from, known_to`` from the rows of ``known_ratings``.

    Pairs about which nothing was received, most of a long history, need their
    next rating only. The others are read in order, a row at a time.
    """
    pair = Window.partitionBy(*PAIR)
    # Of equal times in the history one row is left, so the next row is the next time.
    placed = known.select(
        "*",
        F.lead("ts").over(pair.orderBy("ts", "known_from")).alias("valid_to"),
        F.max(F.col("known_from").isNotNull()).over(pair).alias("received"),
    )
    placed = materialize(placed, "known-ratings")
    never = F.lit(None).cast("timestamp_ntz")
    settled = placed.where("NOT received").select(
        *PAIR, F.col("ts").alias("valid_from"), "valid_to", "rating", never.alias("known_from"), never.alias("known_to")
    )
    moving = placed.where("received").select(*PAIR, "ts", "known_from", "rating").repartition(*PAIR)
    moving = moving.sortWithinPartitions(*PAIR, F.desc("ts"), F.asc_nulls_first("known_from")).mapInArrow(_periods, VERSION_SCHEMA)
    return settled.unionByName(moving).select(*PAIR, "rating", "valid_from", "valid_to", "known_from", "known_to")
