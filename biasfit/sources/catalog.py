"""The film catalog: raw ``item_id::title::genres`` lines.

Lines are split with no quote handling, into exactly three pieces: a stray
``::`` inside a title stays in the third piece, and a short line is padded
with empty strings. ``genres`` is one opaque key and is never split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.text import FIELD_SEPARATOR, signed_long, split_fixed, strip_trailing_cr

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("item_id", T.LongType(), True),
        T.StructField("title", T.StringType(), False),
        T.StructField("genres", T.StringType(), False),
    ]
)


def read_movie_lines(spark, path: str) -> DataFrame:
    """Catalog lines from a Parquet table with the declared line schema."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def catalog_fields(line: str = "line") -> tuple[F.Column, F.Column, F.Column]:
    """``item_id, title, genres`` expressions for a raw catalog line column.

    One trailing carriage return is dropped. ``item_id`` is the first piece
    without surrounding spaces when it is an optional sign and digits within
    64 bits, else null. Title and genres are kept exactly as written.
    """
    first, title, genres = split_fixed(strip_trailing_cr(line), 3)
    return signed_long(first).alias("item_id"), title.alias("title"), genres.alias("genres")


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """One row per catalog line: ``line_no, item_id, title, genres``; none dropped."""
    return lines.select(F.col("line_no").cast("bigint").alias("line_no"), *catalog_fields())


def quarantine_movie_lines(lines: DataFrame) -> DataFrame:
    """Catalog lines with a problem, first match wins: ``empty``, ``bad_id``,
    ``missing_genres`` (fewer than three pieces) or ``extra_field`` (a stray
    ``::`` left in genres)."""
    clean = strip_trailing_cr("line")
    first, _title, genres = split_fixed(clean, 3)
    pieces = F.size(F.split(clean, FIELD_SEPARATOR, 3))
    problem = (
        F.when(clean == F.lit(""), F.lit("empty"))
        .when(signed_long(first).isNull(), F.lit("bad_id"))
        .when(pieces < F.lit(3), F.lit("missing_genres"))
        .when(F.instr(genres, FIELD_SEPARATOR) > 0, F.lit("extra_field"))
    )
    return lines.select("line_no", "line", problem.alias("problem")).where(F.col("problem").isNotNull())


def item_catalog(parsed: DataFrame) -> DataFrame:
    """One entry per film id: title and genres of the line with the greatest ``line_no``.

    A partial aggregate per task, then one shuffle of at most one row per id
    and task; no window sort over the lines.
    """
    latest = (
        parsed.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.max(F.struct("line_no", "title", "genres")).alias("latest"))
    )
    return latest.select(
        "item_id",
        F.col("latest.title").alias("title"),
        F.col("latest.genres").alias("genres"),
        F.col("latest.line_no").alias("line_no"),
    )
