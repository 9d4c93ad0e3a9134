"""Recognising the same film under differently spelt titles.

Titles are compared by letters and digits alone, within the same year, and may
differ in one character for every ten. A title with that many edits keeps one of
its segments whole if it is cut into one more, so titles are only compared when
the start of such a segment stands in both at about the same place.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPARABLE = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("name", T.StringType())])
CHARS_PER_EDIT = 10
# No segment is shorter: ten characters make two of five.
GRAM = 5
YEAR = re.compile(r"\s*\(([0-9]{4})\)\s*$")
LAST_ARTICLE = re.compile(r"^(.*),\s*(the|an|a)\s*$", re.IGNORECASE | re.DOTALL)


def comparable_title(title: str | None) -> tuple[int | None, str | None]:
    """Year and comparable form of a title: ``Étoile, The (1999)`` gives 1999 and ``theetoile``; null without either."""
    year = YEAR.search(title or "")
    if not year:
        return None, None
    name = title[: year.start()]
    article = LAST_ARTICLE.match(name)
    if article:
        name = f"{article[2]} {article[1]}"
    # Lower case can bring new accents.
    plain = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).lower())
    letters = "".join(c for c in plain if unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd"))
    return (int(year[1]), letters) if letters else (None, None)


@F.pandas_udf(COMPARABLE)
def comparable(titles: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([comparable_title(t) for t in titles], columns=["year", "name"]).astype({"year": "Int32"})


def allowed_edits(name: Column) -> Column:
    return F.floor(F.length(name) / CHARS_PER_EDIT).cast("int")


def segment_starts(name: Column) -> Column:
    """``gram, at``: how each segment of a title begins, and where. Short titles have to match as a whole."""
    parts = allowed_edits(name) + 1
    starts = F.transform(F.sequence(F.lit(0), parts - 1), lambda i: F.floor(i * F.length(name) / parts).cast("int"))
    grams = F.transform(starts, lambda at: F.struct(F.substring(name, at + 1, F.lit(GRAM)).alias("gram"), at.alias("at")))
    return F.when(parts > 1, grams).otherwise(F.array(F.struct(F.concat(F.lit("="), name).alias("gram"), F.lit(0).alias("at"))))


def all_grams(name: Column) -> Column:
    """``gram, at`` for everything that ``segment_starts`` of a similar title may hold."""
    starts = F.sequence(F.lit(0), F.greatest(F.length(name) - GRAM, F.lit(0)))
    grams = F.transform(starts, lambda at: F.struct(F.substring(name, at + 1, F.lit(GRAM)).alias("gram"), at.cast("int").alias("at")))
    return F.concat(grams, F.array(F.struct(F.concat(F.lit("="), name).alias("gram"), F.lit(0).alias("at"))))


def link_titles(titles: DataFrame, catalog: DataFrame) -> DataFrame:
    """``title, item_id, edits`` for each distinct ``title`` that names a film of ``catalog(item_id, title)``.

    The title with the fewest edits wins, then the smaller ``item_id``. Titles
    without a year in brackets at the end, or without letters and digits, name no film.
    """
    own = catalog.select("item_id", comparable("title").alias("x")).where("x.year is not null")
    own = own.groupBy("x.year", F.col("x.name").alias("own_name")).agg(F.min("item_id").alias("item_id"))
    asked = titles.select("title").distinct().select("title", comparable("title").alias("x")).where("x.year is not null").select("title", "x.*")
    names = asked.select("year", "name").distinct()
    sought = names.select("year", "name", F.inline(segment_starts(F.col("name"))))
    offered = own.select("year", "own_name", "item_id", F.inline(all_grams(F.col("own_name"))).alias("gram", "own_at"))
    edits = allowed_edits(F.col("name"))
    near = (F.abs(F.col("at") - F.col("own_at")) <= edits) & (F.abs(F.length("name") - F.length("own_name")) <= edits)
    # The segments of a catalog are many times its size, which Spark doesn't foresee: neither side may be broadcast.
    met = sought.join(offered.hint("merge"), ["year", "gram"]).where(near).select("year", "name", "own_name", "item_id").distinct()
    measured = met.withColumn("edits", F.expr(f"levenshtein(name, own_name, cast(length(name) / {CHARS_PER_EDIT} as int))"))
    best = measured.where("edits >= 0").groupBy("year", "name").agg(F.min(F.struct("edits", "item_id")).alias("best"))
    return asked.join(best, ["year", "name"]).select("title", "best.item_id", "best.edits")
