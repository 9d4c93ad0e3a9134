"""Leaderboards and rankings.

``top_n`` keeps ties, like ranking by ``rank()``: a row's rank is one plus the
number of rows strictly ahead of it.

``global_rank`` ranks every row with no limit. It never sorts all rows in one
task: rows are first reduced to distinct values with counts, values are cut
into equal-width buckets, bucket totals (a few hundred rows) give each
bucket's offset, and values are ranked within their bucket in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biasfit.workspace import materialize

RANK_BUCKETS = 512


def order_of(value: str, descending: bool) -> Column:
    return F.desc_nulls_last(value) if descending else F.asc_nulls_last(value)


def top_n(df: DataFrame, value: str, n: int, descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Rows whose rank by ``value`` is at most ``n``; ties kept, nulls last.

    However many rows tie, only the ``n`` first distinct values and their counts
    meet in one task; the rows are then picked by value where they are.
    """
    values = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    ahead = Window.orderBy(order_of("_value", descending)).rowsBetween(Window.unboundedPreceding, -1)
    first = (
        values.orderBy(order_of("_value", descending))
        .limit(n)
        .withColumn(rank_col, (F.coalesce(F.sum("_rows").over(ahead), F.lit(0)) + 1).cast("int"))
        .where(F.col(rank_col) <= n)
        .drop("_rows")
    )
    return df.join(F.broadcast(first), df[value].eqNullSafe(first["_value"])).drop("_value")


def rank_within(df: DataFrame, value: str, descending: bool = False, rank_col: str = "rank") -> DataFrame:
    """Adds a rank over a bounded set of rows (such as a leaderboard's rows)."""
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(order_of(value, descending))))


def number_rows(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with ``name``: 1, 2, … in an ``order`` that no two rows share.

    Rows are sorted in ranges, each in its own task, and numbered on from the
    sizes of the ranges before theirs.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = df.orderBy(*order).select("*", F.spark_partition_id().alias("_range"), in_range.alias("_at"))
    ranges = materialize(ranges, "sorted")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    firsts = sizes.select("_range", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) + 1).alias("_first"))
    return ranges.join(F.broadcast(firsts), "_range").withColumn(name, F.col("_first") + F.col("_at")).drop("_range", "_at", "_first")


def global_rank(df: DataFrame, key: Column, descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Adds ``rank_col`` = 1 + the number of rows whose ``key`` is strictly ahead.

    ``key`` is a double expression; rows where it is null are kept with a null
    rank and do not count as ahead of others. Work is spread over
    ``RANK_BUCKETS`` tasks whatever the row count; a value shared by many rows
    is one row after the first aggregate.
    """
    keyed = df.withColumn("_key", key.cast("double"))
    unranked = keyed.where(F.col("_key").isNull()).withColumn(rank_col, F.lit(None).cast("int")).drop("_key")
    keyed = keyed.where(F.col("_key").isNotNull())
    sign = -1.0 if descending else 1.0
    values = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_c")).withColumn("_o", F.col("_key") * F.lit(sign))
    span = values.agg(F.min("_o").alias("lo"), F.max("_o").alias("hi")).first()
    if span is None or span["lo"] is None:
        return unranked
    lo, hi = float(span["lo"]), float(span["hi"])
    if hi > lo:
        bucket = F.least(
            F.floor((F.col("_o") - F.lit(lo)) / F.lit((hi - lo) / RANK_BUCKETS)).cast("int"), F.lit(RANK_BUCKETS - 1)
        )
    else:
        bucket = F.lit(0)
    values = values.withColumn("_b", bucket)
    totals = values.groupBy("_b").agg(F.sum("_c").alias("_bt"))
    offsets = totals.withColumn(
        "_off", F.sum("_bt").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_o").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        values.join(F.broadcast(offsets), "_b")
        .withColumn(rank_col, (F.lit(1) + F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0))).cast("int"))
        .select("_key", rank_col)
    )
    return keyed.join(ranked, "_key").drop("_key").unionByName(unranked)
