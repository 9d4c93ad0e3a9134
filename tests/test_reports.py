"""Leaderboards over holdout films and the unlimited error reports."""

from __future__ import annotations

import pytest

from biasfit.operators.ranking import rank_within
from biasfit.plans.reports import board_rows, error_report, highest, lowest

EFFECTS = "item_id bigint, bi double, n bigint"
HOLDOUT = "item_id bigint, rating double, title string"


@pytest.fixture(scope="module")
def frames(spark):
    effects = [(i, float(i), 10 + i) for i in range(1, 13)]
    effects += [(20, 12.0, 22), (21, 12.0, 22), (22, 12.0, 99), (23, None, 5)]
    holdout = [(i, 3.0, f"Film {i}") for i in range(1, 13)]
    holdout += [
        (1, 4.0, "Film 1"),  # a second holdout row of film 1 adds no leaderboard row
        (20, 3.0, "Same Title"),  # 20 and 21 share title, bi and n: one row
        (21, 3.0, "Same Title"),
        (22, 3.0, "Same Title"),  # same title, other n: a row of its own
        (12, 3.0, None),  # a null title is one value
        (30, 3.0, "Not In Train"),  # no effect: null bi
    ]
    return spark.createDataFrame(effects, EFFECTS), spark.createDataFrame(holdout, HOLDOUT)


def test_board_rows_distinct_triples(frames):
    effects, holdout = frames
    rows = board_rows(holdout, effects).collect()
    triples = [(r["title"], r["bi"], r["n"]) for r in rows]
    assert len(triples) == len(set(triples))
    assert ("Same Title", 12.0, 22) in triples and ("Same Title", 12.0, 99) in triples
    assert (None, 12.0, 22) in triples
    assert ("Not In Train", None, None) in triples


def test_highest_keeps_ties(frames):
    effects, holdout = frames
    top = highest(board_rows(holdout, effects)).collect()
    # bi = 12 is shared by four triples, all rank 1; then 11, 10, ...
    ranks = sorted((r["rank"], r["bi"]) for r in top)
    assert ranks[:4] == [(1, 12.0)] * 4
    assert [r for r in ranks if r[0] > 4] == [(5, 11.0), (6, 10.0), (7, 9.0), (8, 8.0), (9, 7.0), (10, 6.0)]
    assert all(r["bi"] is not None for r in top)


def test_lowest_and_ascending(frames):
    effects, holdout = frames
    low = sorted((r["rank"], r["bi"]) for r in lowest(board_rows(holdout, effects)).collect())
    assert low == [(k, float(k)) for k in range(1, 11)]
    top = highest(board_rows(holdout, effects)).drop("rank")
    ascending = sorted((r["rank"], r["bi"]) for r in rank_within(top, "bi").collect())
    assert ascending[0] == (1, 6.0) and ascending[-1] == (7, 12.0)


def test_error_report_ranks_every_row(spark, frames):
    effects, holdout = frames
    mu = 3.0
    rows = error_report(holdout, effects, mu).collect()
    # distinct (item, rating, title, bi, n) combinations of the holdout
    distinct = {tuple(r) for r in holdout.collect()}
    assert len(rows) == len(distinct)
    diffs = [r["difference"] for r in rows if r["difference"] is not None]
    for r in rows:
        if r["difference"] is not None:
            assert r["rank"] == 1 + sum(abs(d) > abs(r["difference"]) for d in diffs)
    film1 = sorted(r["difference"] for r in rows if r["title"] == "Film 1")
    assert film1 == [3.0 - mu - 1.0, 4.0 - mu - 1.0]
