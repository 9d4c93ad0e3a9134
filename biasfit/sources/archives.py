"""Zip exports: lines of named members, read inside the executors.

A zip file cannot be split, so one archive is read by one Python worker;
the work spreads across archives. Lines leave the worker in batches of a
bounded size, and everything after the read (parsing, joins) is ordinary
Spark work. Archives that cannot be opened, and members that cannot be
read, give no lines and are reported instead.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biasfit.functions.text import (
    DECIMAL_NUMBER,
    FIELD_SEPARATOR,
    SIGNED_INTEGER,
    to_long_if,
    trim_blanks,
)
from biasfit.sources.catalog import catalog_fields

LINES_PER_BATCH = 50_000
CHARS_PER_READ = 1 << 20

MEMBER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("archive_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("member", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

# The reader runs in Python workers; shipping this module with the task means
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open_text(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> io.TextIOWrapper:
    """The member as a stream of text in which LF, CRLF and CR all end a line."""
    return io.TextIOWrapper(archive.open(member), encoding="utf-8", newline=None)


def _read_archive(content: bytes, names: frozenset[str]) -> Iterator[tuple[str | None, int | None, list[str | None], str | None]]:
    """``member, number of the first line, lines, error`` for a few lines at a time.

    A member is read through once before its first line is given, since damage
    may show only at its end; it is never held in memory as a whole.
    """
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [m for m in archive.infolist() if not m.is_dir() and m.filename.rsplit("/", 1)[-1] in names]
    except Exception as exc:  # any failure to open means the archive is unreadable
        yield None, None, [None], f"unreadable archive: {type(exc).__name__}: {exc}"
        return
    for member in members:
        try:
            with _open_text(archive, member) as text:
                while text.read(CHARS_PER_READ):
                    pass
        except Exception as exc:  # truncated data, bad CRC or bad UTF-8
            yield member.filename, None, [None], f"unreadable member: {type(exc).__name__}: {exc}"
            continue
        with _open_text(archive, member) as text:
            first = 1
            while lines := [line.removesuffix("\n") for line in islice(text, LINES_PER_BATCH)]:
                yield member.filename, first, lines, None
                first += len(lines)


def scan_members(archives: DataFrame, members: tuple[str, ...] = ("ratings.dat",)) -> DataFrame:
    """Lines of every member whose last path component is one of ``members``.

    One row per line (``error`` null), or one row per unreadable archive or
    member (``line`` null, ``error`` set). Archives lacking a member give
    nothing for it and are not errors.
    """
    names = frozenset(members)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns: dict[str, list] = {name: [] for name in MEMBER_LINE_SCHEMA.names}
        for batch in batches:
            for archive_id, path, content in zip(batch["archive_id"], batch["path"], batch["content"]):
                for member, first, lines, error in _read_archive(bytes(content), names):
                    n = len(lines)
                    numbers = [None] if first is None else range(first, first + n)
                    parts = ([int(archive_id)] * n, [path] * n, [member] * n, numbers, lines, [error] * n)
                    for column, part in zip(columns.values(), parts):
                        column.extend(part)
                    if len(columns["line"]) >= LINES_PER_BATCH:
                        yield pd.DataFrame(columns)
                        columns = {name: [] for name in columns}
        if columns["line"]:
            yield pd.DataFrame(columns)

    return archives.select("archive_id", "path", "content").mapInPandas(read, MEMBER_LINE_SCHEMA)


def member_lines(scanned: DataFrame) -> DataFrame:
    """Readable lines: ``archive_id, member, line_no, line``."""
    return scanned.where(F.col("error").isNull()).select("archive_id", "member", "line_no", "line")


def unreadable(scanned: DataFrame) -> DataFrame:
    """Archives or members that could not be read: ``archive_id, path, member, error``."""
    return scanned.where(F.col("error").isNotNull()).select("archive_id", "path", "member", "error")


def parse_archive_ratings(lines: DataFrame) -> DataFrame:
    """Typed ratings lines of archives, or the reason a line is invalid.

    Valid when splitting on ``::`` gives exactly four fields, the ids and
    ``ts`` are whole numbers and the rating is a number; spaces around fields
    are ignored.
    """
    parts = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    field = [trim_blanks(F.get(parts, i)) for i in range(4)]
    user_id = to_long_if(field[0], SIGNED_INTEGER)
    item_id = to_long_if(field[1], SIGNED_INTEGER)
    rating = F.when(field[2].rlike(DECIMAL_NUMBER), field[2].try_cast("double"))
    ts = to_long_if(field[3], SIGNED_INTEGER)
    problem = (
        F.when(F.size(parts) != 4, F.lit("field_count"))
        .when(user_id.isNull() | item_id.isNull(), F.lit("bad_id"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when(ts.isNull(), F.lit("bad_ts"))
    )
    return lines.select(
        "archive_id",
        "member",
        "line_no",
        "line",
        user_id.alias("user_id"),
        item_id.alias("item_id"),
        rating.alias("rating"),
        ts.alias("ts"),
        problem.alias("problem"),
    )


def archive_catalog(lines: DataFrame) -> DataFrame:
    """Per archive, the last line of each film id gives its title and genres.

    ``lines`` are ``movies.dat`` lines from ``member_lines``. Ids are local to
    their archive, so the key is ``(archive_id, item_id)``.
    """
    parsed = lines.select("archive_id", "member", "line_no", *catalog_fields())
    latest = (
        parsed.where(F.col("item_id").isNotNull())
        .groupBy("archive_id", "item_id")
        .agg(F.max(F.struct("member", "line_no", "title", "genres")).alias("latest"))
    )
    return latest.select(
        "archive_id", "item_id", F.col("latest.title").alias("title"), F.col("latest.genres").alias("genres")
    )
