"""Rating files received after the history was loaded.

Each received line is ``user_id::item_id::rating::ts``. Lines are validated
into typed fields or given the name of the first rule they break, so bad
lines are set aside with their raw text instead of being dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.text import (
    DECIMAL_NUMBER,
    FIELD_SEPARATOR,
    MINUS_INTEGER,
    UNSIGNED_INTEGER,
    strip_trailing_cr,
    trim_blanks,
)

DROP_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PARSED_COLUMNS = ["file_name", "line_no", "arrived_at", "user_id", "item_id", "rating", "ts", "problem"]


def read_rating_drops(spark: SparkSession, path: str) -> DataFrame:
    """Received lines from Parquet with the declared schema."""
    return spark.read.schema(DROP_SCHEMA).parquet(path)


def _positive_id(field: F.Column) -> F.Column:
    value = F.when(field.rlike(UNSIGNED_INTEGER), field.try_cast("bigint"))
    return F.when(value > 0, value)


def read_rating_lines(drops: DataFrame) -> DataFrame:
    """One row per received line with typed fields, or the first problem found.

    Problems, in order: ``empty``, ``field_count`` (not exactly four fields
    after splitting on ``::``), ``bad_id`` (not digits, zero, or beyond 64
    bits), ``bad_rating`` (not a decimal number, or outside 0 to 5) and
    ``bad_ts`` (not an optional minus and digits within 64 bits). Fields are
    trimmed of spaces and tabs; for an invalid line all four values are null.
    """
    clean = strip_trailing_cr("line")
    parts = F.split(clean, FIELD_SEPARATOR, -1)
    field = [trim_blanks(F.get(parts, i)) for i in range(4)]
    user_id = _positive_id(field[0])
    item_id = _positive_id(field[1])
    rating = F.when(field[2].rlike(DECIMAL_NUMBER), field[2].try_cast("double"))
    ts = F.when(field[3].rlike(MINUS_INTEGER), field[3].try_cast("bigint"))
    problem = (
        F.when(trim_blanks(clean) == F.lit(""), F.lit("empty"))
        .when(F.size(parts) != F.lit(4), F.lit("field_count"))
        .when(user_id.isNull() | item_id.isNull(), F.lit("bad_id"))
        .when(rating.isNull() | (rating < 0) | (rating > 5), F.lit("bad_rating"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )
    typed = drops.select(
        "file_name",
        "line_no",
        "arrived_at",
        "line",
        user_id.alias("_user_id"),
        item_id.alias("_item_id"),
        rating.alias("_rating"),
        ts.alias("_ts"),
        problem.alias("problem"),
    )
    valid = F.col("problem").isNull()
    return typed.select(
        "file_name",
        "line_no",
        "arrived_at",
        F.when(valid, F.col("_user_id")).alias("user_id"),
        F.when(valid, F.col("_item_id")).alias("item_id"),
        F.when(valid, F.col("_rating")).alias("rating"),
        F.when(valid, F.col("_ts")).alias("ts"),
        "problem",
        "line",
    )


def quarantine_rating_lines(parsed: DataFrame) -> DataFrame:
    """The invalid received lines with their raw text, arrival and problem."""
    return parsed.where(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "arrived_at", "line", "problem"
    )


def valid_rating_lines(parsed: DataFrame) -> DataFrame:
    """Valid received lines, each (file_name, line_no) once, with its first arrival.

    Re-delivered copies of a file carry the same lines; the aggregate keeps
    one row per line with the earliest ``arrived_at``. Partial aggregation
    runs before the shuffle, so a file delivered many times costs little.
    """
    valid = parsed.where(F.col("problem").isNull())
    first = valid.groupBy("file_name", "line_no").agg(
        F.min(F.struct("arrived_at", "user_id", "item_id", "rating", "ts")).alias("first")
    )
    return first.select(
        "file_name",
        "line_no",
        F.col("first.arrived_at").alias("arrived_at"),
        F.col("first.user_id").alias("user_id"),
        F.col("first.item_id").alias("item_id"),
        F.col("first.rating").alias("rating"),
        F.col("first.ts").alias("ts"),
    )


def upsert_ratings(history: DataFrame, received: DataFrame) -> DataFrame:
    """Merges received lines into the history, one row per (user_id, item_id).

    Candidates are history rows with a rating (source ``history``) and
    received lines (source ``drop``). The greatest ``ts`` wins; ties go to a
    received line, then the later arrival, greater file name, greater line
    number and greater rating. Late lines take part like any other. The pick is
    a ``max`` over an ordered struct, so each key is reduced map-side before
    the shuffle and a hot pair never sorts in one task.
    """
    old = history.where(F.col("rating").isNotNull()).select(
        "user_id",
        "item_id",
        "rating",
        "ts",
        F.lit(0).alias("from_drop"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("bigint").alias("line_no"),
    )
    new = received.select(
        "user_id",
        "item_id",
        "rating",
        "ts",
        F.lit(1).alias("from_drop"),
        "arrived_at",
        "file_name",
        "line_no",
    )
    order = F.struct("ts", "from_drop", "arrived_at", "file_name", "line_no", "rating")
    best = (
        old.unionByName(new)
        .groupBy("user_id", "item_id")
        .agg(F.max(order).alias("best"))
    )
    return best.select(
        "user_id",
        "item_id",
        F.col("best.rating").alias("rating"),
        F.col("best.ts").alias("ts"),
        F.when(F.col("best.from_drop") == 1, F.lit("drop")).otherwise(F.lit("history")).alias("source"),
    )
