"""Received rating lines: validation, re-deliveries and the upsert merge."""

from __future__ import annotations

import datetime as dt

from biasfit.sources.drops import (
    DROP_SCHEMA,
    quarantine_rating_lines,
    read_rating_lines,
    upsert_ratings,
    valid_rating_lines,
)
from biasfit.sources.ratings import RATING_SCHEMA

T1 = dt.datetime(2014, 1, 6, 10, 0)
T2 = dt.datetime(2014, 1, 9, 10, 0)

LINES = [
    ("a.dat", 1, T1, "1::10::4.5::1389000000"),
    ("a.dat", 2, T1, " 2 :: 10 :: 3 :: 1389000001 \r"),
    ("a.dat", 3, T1, ""),
    ("a.dat", 4, T1, "   "),
    ("a.dat", 5, T1, "1::10::4::5::6"),
    ("a.dat", 6, T1, "1::10::4"),
    ("a.dat", 7, T1, "x1::10::4::1389000000"),
    ("a.dat", 8, T1, "0::10::4::1389000000"),
    ("a.dat", 9, T1, "1::10::6::1389000000"),
    ("a.dat", 10, T1, "1::10::NA::1389000000"),
    ("a.dat", 11, T1, "1::10::-1::1389000000"),
    ("a.dat", 12, T1, "1::10::4::2014-01-05"),
    ("a.dat", 13, T1, "1;10;4;1389000000"),
    ("a.dat", 14, T1, "1::99999999999999999999::4::1"),
    ("a.dat", 15, T1, "3::11::0.5::-5"),
    ("a.dat", 16, T1, "3::11::5.5::5"),
    # a re-delivered copy of a.dat, later
    ("a.dat", 1, T2, "1::10::4.5::1389000000"),
    ("a.dat", 7, T2, "x1::10::4::1389000000"),
]

EXPECTED_PROBLEMS = {
    1: None,
    2: None,
    3: "empty",
    4: "empty",
    5: "field_count",
    6: "field_count",
    7: "bad_id",
    8: "bad_id",
    9: "bad_rating",
    10: "bad_rating",
    11: "bad_rating",
    12: "bad_ts",
    13: "field_count",
    14: "bad_id",
    15: None,
    16: "bad_rating",
}


def drops(spark):
    return spark.createDataFrame(LINES, DROP_SCHEMA)


def test_problems_in_order(spark):
    rows = read_rating_lines(drops(spark)).where("arrived_at = timestamp_ntz'2014-01-06 10:00:00'").collect()
    assert {r["line_no"]: r["problem"] for r in rows} == EXPECTED_PROBLEMS
    by_no = {r["line_no"]: r for r in rows}
    assert (by_no[2]["user_id"], by_no[2]["item_id"], by_no[2]["rating"], by_no[2]["ts"]) == (2, 10, 3.0, 1389000001)
    assert by_no[15]["ts"] == -5
    for r in rows:
        if r["problem"] is not None:
            assert (r["user_id"], r["item_id"], r["rating"], r["ts"]) == (None, None, None, None)


def test_quarantine_keeps_raw_text_and_each_copy(spark):
    bad = quarantine_rating_lines(read_rating_lines(drops(spark))).collect()
    assert len(bad) == sum(p is not None for p in EXPECTED_PROBLEMS.values()) + 1
    assert {(r["line_no"], r["arrived_at"]) for r in bad if r["line_no"] == 7} == {(7, T1), (7, T2)}


def test_valid_lines_once_with_first_arrival(spark):
    valid = valid_rating_lines(read_rating_lines(drops(spark))).collect()
    assert sorted(r["line_no"] for r in valid) == [1, 2, 15]
    assert all(r["arrived_at"] == T1 for r in valid)


def test_upsert_greatest_ts_then_drop_then_arrival(spark):
    history = spark.createDataFrame(
        [
            (1, 1, 3.0, 100),  # loses to a later received ts
            (1, 2, 3.0, 100),  # tie on ts: the received line wins
            (1, 3, 3.0, 500),  # a late received line loses on ts
            (1, 4, None, 900),  # null ratings never take part
            (1, 5, 2.0, 100),  # only in history
            (1, 5, 2.0, 100),
        ],
        RATING_SCHEMA,
    )
    received = spark.createDataFrame(
        [
            ("f1", 1, T1, 1, 1, 4.0, 200),
            ("f1", 2, T1, 1, 2, 5.0, 100),
            ("f1", 3, T1, 1, 3, 1.0, 10),
            ("f1", 4, T1, 1, 4, 1.5, 10),
            ("f1", 5, T1, 1, 6, 1.0, 50),
            ("f2", 1, T2, 1, 6, 2.0, 50),  # same ts, later arrival wins
        ],
        "file_name string, line_no bigint, arrived_at timestamp_ntz, user_id bigint, item_id bigint, rating double, ts bigint",
    )
    got = {(r["user_id"], r["item_id"]): (r["rating"], r["ts"], r["source"]) for r in upsert_ratings(history, received).collect()}
    assert got == {
        (1, 1): (4.0, 200, "drop"),
        (1, 2): (5.0, 100, "drop"),
        (1, 3): (3.0, 500, "history"),
        (1, 4): (1.5, 10, "drop"),
        (1, 5): (2.0, 100, "history"),
        (1, 6): (2.0, 50, "drop"),
    }
