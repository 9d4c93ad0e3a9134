from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from biasfit.llm import topk


def direct(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    found = []
    for q in np.flatnonzero(queries):
        others = np.flatnonzero(ids != ids[q])
        scores = vectors[others] @ vectors[q]
        best = np.lexsort((ids[others], -scores))[:k]
        found += [(int(ids[q]), rank, int(ids[others[i]]), int(scores[i])) for rank, i in enumerate(best, 1)]
    return found


def test_bounds_do_not_change_the_result():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    rows = np.floor(100 * (centres[rng.integers(0, 20, 1500)] + 0.2 * rng.normal(size=(1500, 16))))
    rows[100:400] = rows[100]  # many ties
    ids = np.arange(1500)
    q, r, score = topk.best_of_block(rows[:60], ids[:60], rows, ids, 5)
    found = sorted((int(a), -int(s), int(b)) for a, b, s in zip(q, r, score))
    assert found == sorted((a, -s, b) for a, _, b, s in direct(rows, ids, ids < 60, 5))


def test_bounds_hold_and_leave_few_rivals():
    rng = np.random.default_rng(3)
    rows = np.floor(100 * rng.normal(size=(2000, 64)))
    queries, n, k = rows[:40], len(rows), 5
    place = rows.argsort(axis=0).argsort(axis=0)
    lists, scores = np.sort(rows, axis=0), queries @ rows.T
    for share in topk.STRETCHES:
        lower, upper = topk.score_bounds(queries, rows, lists, place, int(n * share))
        assert (lower <= scores).all() and (scores <= upper).all()
    rivals = upper >= np.partition(lower, n - k, axis=1)[:, [n - k]]
    assert (rivals.mean(axis=1) <= topk.RIVALS_TO_RESOLVE).all()


def test_repeated_ids_and_other_columns(spark):
    rows = [(0, [1.0, 0.0], 7, "a"), (0, [2.0, 0.0], 7, "b"), (1, [3.0, 1.0], 7, "c"), (1, [3.0, 1.0], 7, "c"), (2, [-1.0, 5.0], 7, "d")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score long, vector string")
    found = topk.search(table, F.col("vec_id") == 0, k=5, scale=1).collect()
    # The query is the least vector of its id, and both rows of id 1 are found.
    assert sorted(map(tuple, found)) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, -1)]


def test_search_over_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS_PER_BLOCK", 50)
    monkeypatch.setattr(topk, "QUERIES_PER_BLOCK", 8)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(230, 8)).astype("float32")
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (1004, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    rows = topk.search(table, F.col("vec_id") % 10 == 0, k=5).collect()
    ids = np.arange(230)
    assert sorted(map(tuple, rows)) == direct(np.floor(vectors.astype(float) * 256), ids, ids % 10 == 0, 5)
    assert topk.search(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert topk.search(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
