"""Row counts per key, and the calendar of rating times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biasfit.functions.dates import utc_date, week_of_epoch


def counts_by(df: DataFrame, *keys: str) -> DataFrame:
    """``keys..., n``: rows per key combination; null is a key value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def with_week(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``week``, the Monday on or before the UTC date of epoch seconds."""
    return df.withColumn("week", week_of_epoch(ts))


def rating_calendar(ratings: DataFrame) -> DataFrame:
    """One row per distinct ``ts``: its UTC ``review_date`` and ``week``."""
    return ratings.select("ts").distinct().select("ts", utc_date("ts").alias("review_date"), week_of_epoch("ts").alias("week"))


def unseen_weeks(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Weeks that occur in ``holdout`` but in no ``train`` row, with holdout row counts."""
    seen = train.select("week").distinct()
    return holdout.join(seen, "week", "left_anti").groupBy("week").agg(F.count(F.lit(1)).alias("rows"))
