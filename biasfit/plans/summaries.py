"""Preparation outputs and descriptive tables.

Catalog parsing, enrichment, history checks, the stratified split and its
repair, the prepared train/holdout table, and counts per film, genre
combination and week. Each function takes ``(spark, folder)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.operators.counts import counts_by, rating_calendar, unseen_weeks
from biasfit.operators.split import QUARTILES, approx_quantiles, exact_quantiles, strata_table
from biasfit.operators.split import cold_start_repair as repair_cold_starts
from biasfit.plans.prepare import HOLDOUT_FRACTION, catalog_of, enriched, load_inputs, prepare, rated, split_rows
from biasfit.sources.catalog import parse_movie_lines as parse_lines
from biasfit.sources.catalog import quarantine_movie_lines as problem_lines
from biasfit.sources.ratings import ENRICHED_COLUMNS
from biasfit.sources.ratings import enrich_ratings as add_titles
from biasfit.sources.ratings import distinct_ratings as without_repeats
from biasfit.sources.ratings import validate_ratings as check_ratings

STRATA_SCHEMA = T.StructType(
    [
        T.StructField("stratum", T.IntegerType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
        T.StructField("rows", T.LongType()),
        T.StructField("quota", T.LongType()),
    ]
)


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog line split into id, title and genres; none dropped."""
    return parse_lines(load_inputs(spark, folder).movie_lines)


def quarantine_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that are empty, lack a usable id or genres, or hold a stray ``::``."""
    return problem_lines(load_inputs(spark, folder).movie_lines)


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per film id; the latest line wins."""
    return catalog_of(load_inputs(spark, folder))


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with its film's title and genres (null when unlisted)."""
    return enriched(load_inputs(spark, folder))


def distinct_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The history without exact repeated rows."""
    return without_repeats(load_inputs(spark, folder).ratings)


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of history rows failing each data check."""
    inputs = load_inputs(spark, folder)
    return check_ratings(inputs.ratings, catalog_of(inputs))


def week_of_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """UTC date and review week of every distinct rating time."""
    return rating_calendar(load_inputs(spark, folder).ratings)


def strata_frame(spark: SparkSession, strata) -> DataFrame:
    return spark.createDataFrame(
        [(s.stratum, s.lower, s.upper, s.rows, s.quota) for s in strata], STRATA_SCHEMA
    )


def rating_quantile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """The rating strata of the holdout split, with their sizes and quotas."""
    rows = rated(load_inputs(spark, folder).ratings)
    breaks = exact_quantiles(rows, "rating")
    return strata_frame(spark, strata_table(rows, "rating", HOLDOUT_FRACTION, breaks))


def approx_rating_quantile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of the rating from a mergeable sketch, for very large or continuous labels."""
    ratings = load_inputs(spark, folder).ratings
    values = approx_quantiles(ratings, "rating", QUARTILES)
    schema = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("value", T.DoubleType())])
    return spark.createDataFrame(list(zip(QUARTILES, values)), schema)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded 10% sample of rated rows, stratified by rating, before repair."""
    inputs = load_inputs(spark, folder)
    flagged, _ = split_rows(rated(inputs.ratings))
    return add_titles(flagged, catalog_of(inputs)).select(*ENRICHED_COLUMNS, F.col("stratum").cast("int"), "sampled")


def cold_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled rows moved back to train because their user or film is unseen."""
    inputs = load_inputs(spark, folder)
    flagged, _ = split_rows(rated(inputs.ratings))
    moved = repair_cold_starts(flagged).where(F.col("moved"))
    return add_titles(moved, catalog_of(inputs)).select(*ENRICHED_COLUMNS)


def prepare_train_holdout(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The whole preparation; ``side`` tells train from holdout. With ``output``,
    writes ``train`` and ``holdout`` tables there."""
    prepared = prepare(spark, folder)
    table = prepared.table.select(*ENRICHED_COLUMNS, "side")
    if output:
        for side in ("train", "holdout"):
            table.where(F.col("side") == side).drop("side").write.parquet(os.path.join(output, side))
    return table


def global_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The mean training rating and the number of training rows."""
    return prepare(spark, folder).train.agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("rows"))


def item_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per film and title."""
    return counts_by(prepare(spark, folder).train, "item_id", "title")


def genre_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per genre combination (one opaque key)."""
    return counts_by(prepare(spark, folder).train, "genres")


def week_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows per review week; weeks without ratings are absent."""
    return counts_by(prepare(spark, folder).train, "week")


def unseen_holdout_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout weeks with no training rating, and their holdout row counts."""
    prepared = prepare(spark, folder)
    return unseen_weeks(prepared.train, prepared.holdout)



# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same results independently; tests compare the queries with it.

# Catalog lines cut at the first two '::' after dropping one trailing CR.
PARSED_CATALOG_LINES_SQL = r"""
WITH clean AS (
    SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM movie_lines
), cut AS (
    SELECT line_no, l,
           CASE WHEN instr(l, '::') = 0 THEN l ELSE substr(l, 1, instr(l, '::') - 1) END AS f1,
           CASE WHEN instr(l, '::') = 0 THEN NULL ELSE substr(l, instr(l, '::') + 2) END AS rest
    FROM clean
)
SELECT line_no,
       CASE WHEN regexp_matches(trim(f1), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f1) AS BIGINT) END AS item_id,
       coalesce(CASE WHEN instr(rest, '::') = 0 THEN rest ELSE substr(rest, 1, instr(rest, '::') - 1) END, '') AS title,
       coalesce(CASE WHEN instr(rest, '::') = 0 THEN NULL ELSE substr(rest, instr(rest, '::') + 2) END, '') AS genres,
       l,
       rest IS NULL OR instr(rest, '::') = 0 AS short_line
FROM cut
"""

CATALOG_PROBLEM_LINES_SQL = f"""
SELECT p.line_no, m.line,
       CASE WHEN p.l = '' THEN 'empty'
            WHEN p.item_id IS NULL THEN 'bad_id'
            WHEN p.short_line THEN 'missing_genres'
            WHEN instr(p.genres, '::') > 0 THEN 'extra_field' END AS problem
FROM ({PARSED_CATALOG_LINES_SQL}) p JOIN movie_lines m ON m.line_no = p.line_no
WHERE p.l = '' OR p.item_id IS NULL OR p.short_line OR instr(p.genres, '::') > 0
"""

LATEST_CATALOG_ENTRIES_SQL = f"""
SELECT item_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres, max(line_no) AS line_no
FROM ({PARSED_CATALOG_LINES_SQL}) WHERE item_id IS NOT NULL GROUP BY item_id
"""

ENRICHED_RATINGS_SQL = f"""
SELECT r.user_id, r.item_id, r.rating, r.ts, c.title, c.genres
FROM ratings r LEFT JOIN ({LATEST_CATALOG_ENTRIES_SQL}) c ON r.item_id = c.item_id
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings"

RATING_CHECK_COUNTS_SQL = f"""
SELECT 'null_rating' AS "check", count(*) FILTER (WHERE rating IS NULL) AS rows FROM ratings
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating < 0 OR rating > 5) FROM ratings
UNION ALL SELECT 'bad_ts', count(*) FILTER (WHERE ts <= 0) FROM ratings
UNION ALL SELECT 'repeated_row', count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings)) FROM ratings
UNION ALL SELECT 'repeated_pair', count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) FROM ratings
UNION ALL SELECT 'unknown_item', count(*) FROM ratings
    WHERE item_id NOT IN (SELECT item_id FROM ({LATEST_CATALOG_ENTRIES_SQL}))
"""

# UTC day of epoch seconds, and its ISO (Monday) week.
RATING_CALENDAR_SQL = """
SELECT ts, d AS review_date, CAST(date_trunc('week', d) AS DATE) AS week
FROM (SELECT ts, CAST(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS DATE) AS d
      FROM (SELECT DISTINCT ts FROM ratings))
"""

# The prepared split written out directly: quartile breaks, strata closed on the
# right, md5 order within a stratum, ceil(rows / 10) sampled, then rows whose
# user or film is missing from the unsampled rows go back to train. Ends with
# the CTEs ``flagged`` (before repair), ``repaired``, ``train`` and ``holdout``.
PREPARED_SPLIT_SQL = f"""
WITH rated AS (
    SELECT * FROM ({ENRICHED_RATINGS_SQL}) WHERE rating IS NOT NULL
), breaks AS (
    SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS b FROM rated
), keyed AS (
    SELECT r.*,
           CASE WHEN len(b) <= 2 OR r.rating <= b[2] THEN 1
                WHEN len(b) = 3 OR r.rating <= b[3] THEN 2
                WHEN len(b) = 4 OR r.rating <= b[4] THEN 3
                ELSE 4 END AS stratum,
           CAST(r.user_id AS VARCHAR) || '::' || CAST(r.item_id AS VARCHAR) || '::'
               || CAST(r.rating AS VARCHAR) || '::' || CAST(r.ts AS VARCHAR) AS txt
    FROM rated r, breaks
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY md5('1|' || txt), txt) AS pos,
              count(*) OVER (PARTITION BY stratum) AS cnt
    FROM keyed
), flagged AS (
    SELECT user_id, item_id, rating, ts, title, genres, stratum, pos <= (cnt + 9) // 10 AS sampled FROM ordered
), repaired AS (
    SELECT f.*, f.sampled AND (
               f.user_id NOT IN (SELECT user_id FROM flagged WHERE NOT sampled)
               OR f.item_id NOT IN (SELECT item_id FROM flagged WHERE NOT sampled)) AS moved
    FROM flagged f
), sided AS (
    SELECT user_id, item_id, rating, ts, title, genres,
           CAST(date_trunc('week', CAST(DATE '1970-01-01' + CAST(floor(ts / 86400.0) AS INTEGER) AS DATE)) AS DATE) AS week,
           CASE WHEN sampled AND NOT moved THEN 'holdout' ELSE 'train' END AS side
    FROM repaired
), train AS (
    SELECT * FROM sided WHERE side = 'train'
), holdout AS (
    SELECT * FROM sided WHERE side = 'holdout'
)
"""

STRATA_SQL = PREPARED_SPLIT_SQL + """
SELECT stratum, b[stratum] AS lower, b[least(stratum + 1, len(b))] AS upper, count(*) AS rows, (count(*) + 9) // 10 AS quota
FROM flagged, breaks GROUP BY stratum, b
"""

STRATIFIED_SAMPLE_SQL = PREPARED_SPLIT_SQL + "SELECT user_id, item_id, rating, ts, title, genres, stratum, sampled FROM flagged"

MOVED_ROWS_SQL = PREPARED_SPLIT_SQL + "SELECT user_id, item_id, rating, ts, title, genres FROM repaired WHERE moved"

TRAIN_HOLDOUT_SQL = PREPARED_SPLIT_SQL + "SELECT user_id, item_id, rating, ts, title, genres, side FROM sided"

TRAIN_MEAN_SQL = PREPARED_SPLIT_SQL + "SELECT avg(rating) AS mu, count(*) AS rows FROM train"

TRAIN_ROWS_PER_ITEM_SQL = PREPARED_SPLIT_SQL + "SELECT item_id, title, count(*) AS n FROM train GROUP BY item_id, title"

TRAIN_ROWS_PER_GENRES_SQL = PREPARED_SPLIT_SQL + "SELECT genres, count(*) AS n FROM train GROUP BY genres"

TRAIN_ROWS_PER_WEEK_SQL = PREPARED_SPLIT_SQL + "SELECT week, count(*) AS n FROM train GROUP BY week"

UNSEEN_HOLDOUT_WEEKS_SQL = PREPARED_SPLIT_SQL + """
SELECT week, count(*) AS rows FROM holdout WHERE week NOT IN (SELECT week FROM train) GROUP BY week
"""
