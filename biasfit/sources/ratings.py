"""The rating history: reading, enriching, de-duplicating and checking it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.text import FIELD_SEPARATOR, MINUS_INTEGER, SIGNED_INTEGER, DECIMAL_NUMBER, to_long_if, trim_blanks
from biasfit.workspace import broadcast_if_small, materialize

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]

RATING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("ts", T.LongType(), True),
    ]
)

ENRICHED_COLUMNS = RATING_COLUMNS + ["title", "genres"]


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The rating history from Parquet with the declared schema."""
    return spark.read.schema(RATING_SCHEMA).parquet(path)


def read_rating_text(spark: SparkSession, path: str) -> DataFrame:
    """Headerless ``user_id::item_id::rating::ts`` text files as typed ratings.

    Lines that do not split into four fields of the right form give nulls in
    the fields that do not parse, so nothing is dropped silently.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    field = [trim_blanks(F.get(parts, i)) for i in range(4)]
    return lines.select(
        to_long_if(field[0], SIGNED_INTEGER).alias("user_id"),
        to_long_if(field[1], SIGNED_INTEGER).alias("item_id"),
        F.when(field[2].rlike(DECIMAL_NUMBER), field[2].try_cast("double")).alias("rating"),
        to_long_if(field[3], MINUS_INTEGER).alias("ts"),
    )


def enrich_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with the title and genres of its film; unmatched ratings keep nulls.

    Columns that ``ratings`` has beside its own four come last.

    The catalog holds one row per film, so the row count is unchanged. It is
    written once and broadcast only when its count is within bound; otherwise
    the join shuffles and AQE's skew handling splits hot film ids.
    """
    entries = materialize(catalog.select("item_id", "title", "genres"), "catalog")
    more = [c for c in ratings.columns if c not in ENRICHED_COLUMNS]
    return ratings.join(broadcast_if_small(entries), "item_id", "left").select(*ENRICHED_COLUMNS, *more)


def distinct_ratings(ratings: DataFrame) -> DataFrame:
    """The history without exact repeated rows; null ratings compare equal."""
    return ratings.select(*RATING_COLUMNS).distinct()


def validate_ratings(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per data check with the number of rows failing it.

    ``repeated_row`` and ``repeated_pair`` count rows beyond the first of each
    group. Each check is an aggregate with map-side combining, so a hot key or
    a large group of copies never lands whole in one task.
    """
    known = catalog.select("item_id").distinct().withColumn("_known", F.lit(True))
    flagged = ratings.join(known, "item_id", "left")
    row_checks = flagged.agg(
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_rating"),
        F.count(F.when((F.col("rating") < 0) | (F.col("rating") > 5), 1)).alias("rating_out_of_range"),
        F.count(F.when(F.col("ts") <= 0, 1)).alias("bad_ts"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_item"),
    )

    def beyond_first(keys: list[str], name: str) -> DataFrame:
        groups = ratings.groupBy(*keys).count()
        return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias(name))

    per_row = row_checks.select(
        F.expr(
            "stack(4, 'null_rating', null_rating, 'rating_out_of_range', rating_out_of_range, "
            "'bad_ts', bad_ts, 'unknown_item', unknown_item) AS (check, rows)"
        )
    )
    counts = [
        per_row,
        beyond_first(RATING_COLUMNS, "rows").select(F.lit("repeated_row").alias("check"), "rows"),
        beyond_first(["user_id", "item_id"], "rows").select(F.lit("repeated_pair").alias("check"), "rows"),
    ]
    return reduce(DataFrame.unionByName, counts).select("check", F.col("rows").cast("bigint"))
