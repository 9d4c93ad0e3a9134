"""The rating history as it was known on any day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.operators.versions import known_ratings, rating_versions
from biasfit.sources.ratings import read_ratings
from biasfit.streaming.drops import stream_rating_drops
from biasfit.workspace import table_path


def rating_history_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with the period in which it held and the period in which that was known.

    ``as_known`` picks the rows of one moment, by which past results can be repeated.
    """
    history = read_ratings(spark, table_path(folder, "ratings"))
    return rating_versions(known_ratings(history, stream_rating_drops(spark, folder)))


def as_known(versions: DataFrame, ts: Column, moment: Column) -> DataFrame:
    """The rating each user held for each film at epoch second ``ts``, by what was known at ``moment``."""
    held = (F.col("valid_from") <= ts) & (F.col("valid_to").isNull() | (F.col("valid_to") > ts))
    known = (F.col("known_from").isNull() | (F.col("known_from") <= moment)) & (
        F.col("known_to").isNull() | (F.col("known_to") > moment)
    )
    return versions.where(held & known).select("user_id", "item_id", "rating", F.col("valid_from").alias("ts"))
