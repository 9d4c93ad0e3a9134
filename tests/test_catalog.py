"""Catalog line parsing, problem lines and the latest-line-wins catalog."""

from __future__ import annotations

from biasfit.sources.catalog import LINE_SCHEMA, item_catalog, parse_movie_lines, quarantine_movie_lines

LINES = [
    (1, "movieId::title::genres"),
    (2, "1::Toy Story (1995)::Animation|Comedy"),
    (3, ""),
    (4, "2::No Genres (1990)"),
    (5, "3::Two::Colons (2001)::Drama"),
    (6, "m1234::Bad Id (1999)::Drama"),
    (7, " 4 ::Spaced Id (1999)::Drama\r"),
    (8, "1::Toy Story, corrected (1995)::Comedy|Animation"),
    (9, "#5::Hash (1999)::Drama"),
    (10, "5-b::Suffix (1999)::Drama"),
    (11, "99999999999999999999::Too Big (1999)::Drama"),
    (12, "6::  Keep  Spaces \"quoted\" (2000)::(unlisted)"),
    (13, "\r"),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, LINE_SCHEMA)


def test_parse_keeps_every_line_and_splits_in_three(spark):
    rows = {r["line_no"]: r for r in parse_movie_lines(lines_df(spark)).collect()}
    assert len(rows) == len(LINES)
    assert (rows[1]["item_id"], rows[1]["title"], rows[1]["genres"]) == (None, "title", "genres")
    assert (rows[2]["item_id"], rows[2]["title"], rows[2]["genres"]) == (1, "Toy Story (1995)", "Animation|Comedy")
    assert (rows[3]["item_id"], rows[3]["title"], rows[3]["genres"]) == (None, "", "")
    assert (rows[4]["item_id"], rows[4]["genres"]) == (2, "")
    assert (rows[5]["title"], rows[5]["genres"]) == ("Two", "Colons (2001)::Drama")
    assert rows[6]["item_id"] is None
    assert (rows[7]["item_id"], rows[7]["genres"]) == (4, "Drama")
    assert rows[9]["item_id"] is None and rows[10]["item_id"] is None and rows[11]["item_id"] is None
    assert rows[12]["title"] == '  Keep  Spaces "quoted" (2000)'
    assert (rows[13]["item_id"], rows[13]["title"]) == (None, "")


def test_quarantine_first_problem_wins(spark):
    got = {r["line_no"]: r["problem"] for r in quarantine_movie_lines(lines_df(spark)).collect()}
    assert got == {
        1: "bad_id",
        3: "empty",
        4: "missing_genres",
        5: "extra_field",
        6: "bad_id",
        9: "bad_id",
        10: "bad_id",
        11: "bad_id",
        13: "empty",
    }


def test_quarantine_keeps_raw_line(spark):
    got = {r["line_no"]: r["line"] for r in quarantine_movie_lines(lines_df(spark)).collect()}
    assert got[13] == "\r"


def test_catalog_latest_line_wins(spark):
    cat = {r["item_id"]: r for r in item_catalog(parse_movie_lines(lines_df(spark))).collect()}
    assert sorted(cat) == [1, 2, 3, 4, 6]
    assert cat[1]["title"] == "Toy Story, corrected (1995)"
    assert cat[1]["genres"] == "Comedy|Animation"
    assert cat[1]["line_no"] == 8
    assert cat[2]["genres"] == ""
