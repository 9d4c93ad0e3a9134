"""Zip exports: member lines, unreadable archives, parsing and per-archive titles."""

from __future__ import annotations

import io
import zipfile

from biasfit.sources import archives as zips


def make_zip(files: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in files.items():
            z.writestr(name, data)
    return buf.getvalue()


def archives_df(spark):
    good = make_zip(
        {
            "site-export/ratings.dat": b"1::10::4.5::100\r\n1::11::x::100\r\n\r\n2::10::3::5\r\n",
            "site-export/movies.dat": b"10::Film A (1990)::Drama\n10::Film A, fixed (1990)::Drama\n11::No Genres (1991)\n",
            "site-export/README.txt": b"made-up readme for the test\n",
        }
    )
    no_movies = make_zip({"data/ratings.dat": b"7::10::2::1\n7::10::2::1"})
    cr_only = make_zip({"export-0001/ratings.dat": b"3::1::1::1\r3::2::2::2\r", "export-0001/movies.dat": b"1::Other (2000)::Comedy"})
    truncated = good[: len(good) // 2]
    rows = [(1, "a.zip", good), (2, "b.zip", no_movies), (3, "c.zip", cr_only), (4, "d.zip", truncated), (5, "e.zip", b"not a zip")]
    return spark.createDataFrame(rows, "archive_id bigint, path string, content binary")


def test_member_lines_and_line_ends(spark):
    scanned = zips.scan_members(archives_df(spark), ("ratings.dat",))
    lines = sorted(tuple(r) for r in zips.member_lines(scanned).collect())
    assert lines == [
        (1, "site-export/ratings.dat", 1, "1::10::4.5::100"),
        (1, "site-export/ratings.dat", 2, "1::11::x::100"),
        (1, "site-export/ratings.dat", 3, ""),
        (1, "site-export/ratings.dat", 4, "2::10::3::5"),
        (2, "data/ratings.dat", 1, "7::10::2::1"),
        (2, "data/ratings.dat", 2, "7::10::2::1"),
        (3, "export-0001/ratings.dat", 1, "3::1::1::1"),
        (3, "export-0001/ratings.dat", 2, "3::2::2::2"),
    ]
    bad = {r["archive_id"]: r["path"] for r in zips.unreadable(scanned).collect()}
    assert bad == {4: "d.zip", 5: "e.zip"}


def test_damage_late_in_a_member_leaves_no_lines(spark, monkeypatch):
    monkeypatch.setattr(zips, "LINES_PER_BATCH", 1000)
    lines = b"".join(b"%d::1::3::9\n" % n for n in range(1, 200_001))
    # Made up for the test: text that stops being UTF-8 in its last line, and a flipped byte near the end of the data.
    bad_text = make_zip({"data/ratings.dat": lines + b"\xff\n", "data/movies.dat": b"1::A (1990)::Drama\n"})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_STORED) as z:
        z.writestr("data/ratings.dat", lines)
    flipped = bytearray(buf.getvalue())
    flipped[len(lines) - 5] ^= 1
    rows = [(1, "a.zip", bad_text), (2, "b.zip", bytes(flipped)), (3, "c.zip", make_zip({"ratings.dat": lines}))]
    scanned = zips.scan_members(spark.createDataFrame(rows, "archive_id bigint, path string, content binary"), ("ratings.dat", "movies.dat"))
    found = zips.member_lines(scanned).groupBy("archive_id", "member").agg({"*": "count", "line_no": "max"}).collect()
    assert {tuple(r) for r in found} == {(1, "data/movies.dat", 1, 1), (3, "ratings.dat", 200_000, 200_000)}
    assert sorted((r["archive_id"], r["member"]) for r in zips.unreadable(scanned).collect()) == [(1, "data/ratings.dat"), (2, "data/ratings.dat")]


def test_parse_and_join_titles_within_archive(spark):
    scanned = zips.scan_members(archives_df(spark), ("ratings.dat", "movies.dat"))
    lines = zips.member_lines(scanned)
    ratings = zips.parse_archive_ratings(lines.where("member like '%ratings.dat'"))
    problems = {(r["archive_id"], r["line_no"]): r["problem"] for r in ratings.collect() if r["problem"]}
    assert problems == {(1, 2): "bad_rating", (1, 3): "field_count"}
    catalog = zips.archive_catalog(lines.where("member like '%movies.dat'"))
    titles = {(r["archive_id"], r["item_id"]): (r["title"], r["genres"]) for r in catalog.collect()}
    assert titles == {
        (1, 10): ("Film A, fixed (1990)", "Drama"),
        (1, 11): ("No Genres (1991)", ""),
        (3, 1): ("Other (2000)", "Comedy"),
    }
