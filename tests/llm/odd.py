"""Rows that every text operator has to take: made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LONG = "one endless line of words " * 3000
ROWS = [
    (1, "The first text.\nIt has two lines of its own.", "en", "a", 44),
    (1, "The first text.\nIt has two lines of its own.", "en", "a", 44),
    (2, None, "en", "a", None),
    (3, "", None, None, 0),
    (4, " \n\t\n", "de", "b", 4),
    (None, "No id, but words.", "en", "b", 17),
    (5, "ÉÀ ß 日本語 😀\x00\u0085x", "fr", None, 14),
    (6, LONG, "en", "a", len(LONG)),
    (7, LONG, None, "a", len(LONG)),
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The rows with extra columns that are named like ones the operators use inside."""
    docs = spark.createDataFrame(ROWS, SCHEMA)
    for name in ("row", "key", "host", "line", "words", "places", "id", "tag", "text_key", "tokens", "domain", "doc", "kept"):
        docs = docs.withColumn(name, F.lit("extra"))
    return docs


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
