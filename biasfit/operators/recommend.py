"""The best films that each user has not rated yet.

The score that films are ordered by is the same for all users, so films are
numbered once. The j-th film left for a user is then film number ``j`` plus the
number of rated films ahead of it, which follows from the user's own ratings:
no user is ever paired with films that are not recommended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_unrated(users: DataFrame, rated: DataFrame, films: DataFrame, k: int) -> DataFrame:
    """Adds ``rank`` (1 to ``k``) and ``place`` to ``users``: one row for each of the first ``k`` films left.

    ``films`` has ``item_id`` and ``place``, numbered from 1 without gaps;
    ``rated`` has ``user_id`` and ``item_id``. A place beyond the last film
    means that none is left.
    """
    known = rated.select("user_id", "item_id").distinct().join(films.select("item_id", "place"), "item_id")
    by_place = Window.partitionBy("user_id").orderBy("place")
    # How many films that the user has not rated come before a rated one.
    ahead = known.select("user_id", (F.col("place") - F.row_number().over(by_place)).alias("left_before"))
    skipped = ahead.where(F.col("left_before") < k).groupBy("user_id").agg(
        F.array(*[F.count(F.when(F.col("left_before") < j, 1)) for j in range(1, k + 1)]).alias("skipped")
    )
    none = F.array_repeat(F.lit(0).cast("bigint"), k)
    return (
        users.join(skipped, "user_id", "left")
        .select(*users.columns, F.posexplode(F.coalesce("skipped", none)).alias("before", "skipped"))
        .select(*users.columns, (F.col("before") + 1).alias("rank"), (F.col("before") + 1 + F.col("skipped")).alias("place"))
    )
