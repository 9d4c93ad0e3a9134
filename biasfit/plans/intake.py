"""Intake of received rating files and of zip exports from partner sites.

Received lines are validated into typed fields; invalid ones are set aside
with their raw text and reason. Re-delivered copies of a file (same file
name and line numbers, later arrival) add nothing. The merge into the
history is an upsert keyed by ``(user_id, item_id)``.

Zip exports are read once, inside the executors; their ids are local to the
archive, so every join inside an archive's data is keyed by ``archive_id``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biasfit.sources import archives as zips
from biasfit.sources.drops import (
    quarantine_rating_lines as bad_lines,
    read_rating_drops,
    read_rating_lines as parse_lines,
    upsert_ratings,
    valid_rating_lines,
)
from biasfit.sources.ratings import read_ratings
from biasfit.workspace import materialize, scratch_path, table_path

LINE_COLUMNS = ["file_name", "line_no", "arrived_at", "user_id", "item_id", "rating", "ts", "problem"]
ARCHIVE_COLUMNS = ["archive_id", "line_no", "user_id", "item_id", "rating", "ts", "title", "genres"]


def received_lines(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lines(read_rating_drops(spark, table_path(folder, "rating_drops")))


def read_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every received line as typed fields, or the name of its first problem."""
    return received_lines(spark, folder).select(*LINE_COLUMNS)


def quarantine_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The invalid received lines with their raw text and reason."""
    return bad_lines(received_lines(spark, folder))


def ingest_rating_drops(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Batch merge of received files into the history: validate, drop
    re-deliveries, upsert by user and film.

    Writes ``quarantine`` and ``ratings`` (the merged table) below the new folder
    ``output``, or below a scratch folder.
    """
    output = output or scratch_path(spark, "rating-intake")
    parsed = received_lines(spark, folder)
    history = read_ratings(spark, table_path(folder, "ratings"))
    merged = upsert_ratings(history, valid_rating_lines(parsed))
    materialize(bad_lines(parsed), "quarantine", os.path.join(output, "quarantine"))
    return materialize(merged, "ratings", os.path.join(output, "ratings"))


def _archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "archives"))


def read_zip_member(
    spark: SparkSession, folder: str, member: str = "ratings.dat", output: str | None = None
) -> DataFrame:
    """Lines of the named member of every readable zip archive.

    Archives are unzipped once. Those that could not be read are reported in a
    table ``unreadable`` below the new folder ``output``, or a scratch folder.
    """
    output = output or scratch_path(spark, "zip-members")
    scanned = materialize(zips.scan_members(_archives(spark, folder), (member,)), "scanned", os.path.join(output, "scanned"))
    materialize(zips.unreadable(scanned), "unreadable", os.path.join(output, "unreadable"))
    return zips.member_lines(scanned)


def unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archives, or their ratings and movies members, that could not be read."""
    scanned = zips.scan_members(_archives(spark, folder), ("ratings.dat", "movies.dat"))
    return zips.unreadable(scanned)


def ingest_archives(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Whole archive intake: typed ratings with titles from their own archive.

    Each archive is unzipped once; the lines are written and read back, then
    parsed and joined in Spark. Writes ``ratings``, ``films`` (each archive's own
    catalog), ``quarantine`` (invalid ratings lines) and ``unreadable`` below the new folder ``output``, or a scratch folder.
    """
    output = output or scratch_path(spark, "archive-intake")
    scanned = materialize(zips.scan_members(_archives(spark, folder), ("ratings.dat", "movies.dat")), "zip_lines")
    lines = zips.member_lines(scanned)
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    parsed = zips.parse_archive_ratings(lines.where(base == "ratings.dat"))
    catalog = zips.archive_catalog(lines.where(base == "movies.dat"))
    catalog = materialize(catalog, "films", os.path.join(output, "films"))
    valid = parsed.where(F.col("problem").isNull())
    result = valid.join(catalog, ["archive_id", "item_id"], "left").select(*ARCHIVE_COLUMNS)
    invalid = parsed.where(F.col("problem").isNotNull()).select("archive_id", "member", "line_no", "line", "problem")
    materialize(invalid, "quarantine", os.path.join(output, "quarantine"))
    materialize(zips.unreadable(scanned), "unreadable", os.path.join(output, "unreadable"))
    return materialize(result, "ratings", os.path.join(output, "ratings"))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same results independently; tests compare the queries with it.

# Received lines split on '::', fields trimmed of spaces and tabs, first problem named.
TYPED_RECEIVED_LINES_SQL = r"""
WITH clean AS (
    SELECT file_name, line_no, arrived_at, line, regexp_replace(line, '\r$', '') AS l FROM rating_drops
), fields AS (
    SELECT *, string_split(l, '::') AS parts FROM clean
), trimmed AS (
    SELECT file_name, line_no, arrived_at, line, l, len(parts) AS nf,
           regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') AS f1,
           regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') AS f2,
           regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') AS f3,
           regexp_replace(parts[4], '^[ \t]+|[ \t]+$', '', 'g') AS f4
    FROM fields
), typed AS (
    SELECT *,
           CASE WHEN regexp_matches(f1, '^[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS u,
           CASE WHEN regexp_matches(f2, '^[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS i,
           CASE WHEN regexp_matches(f3, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN TRY_CAST(f3 AS DOUBLE) END AS r,
           CASE WHEN regexp_matches(f4, '^-?[0-9]+$') THEN TRY_CAST(f4 AS BIGINT) END AS t
    FROM trimmed
), judged AS (
    SELECT *,
           CASE WHEN regexp_replace(l, '^[ \t]+|[ \t]+$', '', 'g') = '' THEN 'empty'
                WHEN nf <> 4 THEN 'field_count'
                WHEN u IS NULL OR i IS NULL OR u = 0 OR i = 0 THEN 'bad_id'
                WHEN r IS NULL OR r < 0 OR r > 5 THEN 'bad_rating'
                WHEN t IS NULL THEN 'bad_ts' END AS problem
    FROM typed
)
SELECT file_name, line_no, arrived_at,
       CASE WHEN problem IS NULL THEN u END AS user_id,
       CASE WHEN problem IS NULL THEN i END AS item_id,
       CASE WHEN problem IS NULL THEN r END AS rating,
       CASE WHEN problem IS NULL THEN t END AS ts,
       problem, line
FROM judged
"""

INVALID_RECEIVED_LINES_SQL = f"""
SELECT file_name, line_no, arrived_at, line, problem FROM ({TYPED_RECEIVED_LINES_SQL}) WHERE problem IS NOT NULL
"""

# History rows with a rating and each valid received line once compete per
# (user_id, item_id); the order of the window states the tie rules.
MERGED_RATINGS_SQL = f"""
WITH received AS (
    SELECT file_name, line_no, min(arrived_at) AS arrived_at,
           arg_min(user_id, arrived_at) AS user_id, arg_min(item_id, arrived_at) AS item_id,
           arg_min(rating, arrived_at) AS rating, arg_min(ts, arrived_at) AS ts
    FROM ({TYPED_RECEIVED_LINES_SQL}) WHERE problem IS NULL GROUP BY file_name, line_no
), candidates AS (
    SELECT user_id, item_id, rating, ts, 0 AS from_drop, NULL::TIMESTAMP AS arrived_at,
           NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no
    FROM ratings WHERE rating IS NOT NULL
    UNION ALL
    SELECT user_id, item_id, rating, ts, 1, arrived_at, file_name, line_no FROM received
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, item_id
        ORDER BY ts DESC, from_drop DESC, arrived_at DESC NULLS LAST, file_name DESC NULLS LAST,
                 line_no DESC NULLS LAST, rating DESC) AS pick
    FROM candidates
)
SELECT user_id, item_id, rating, ts, CASE WHEN from_drop = 1 THEN 'drop' ELSE 'history' END AS source
FROM ranked WHERE pick = 1
"""
