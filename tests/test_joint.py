from __future__ import annotations

import random

import numpy as np
import pytest
from biasfit.operators.single_genres import single_genre_effects

SCHEMA = "user_id long, item_id long, rating double, ts long, genres string"


def ratings(n: int) -> list[tuple]:
    rng = random.Random(3)
    kinds = ["A|B", "B|A", "A", "C|B|", None, "", "C"]
    rows = []
    for _ in range(n):
        item = min(rng.randint(1, 30), rng.randint(1, 30))
        rows.append((min(rng.randint(1, 40), rng.randint(1, 40)), item, rng.randint(1, 10) / 2, rng.randint(0, 9) * 604800, kinds[item % 7]))
    return rows + rows[:5]


def solved(columns: list[list], y: np.ndarray, lam: float) -> dict:
    """One unknown for each value in ``columns`` (a list of values for each row), by dense linear algebra."""
    names = sorted({v for row in columns for v in row}, key=str)
    x = np.array([[v in row for v in names] for row in columns], dtype=float)
    return dict(zip(names, np.linalg.solve(x.T @ x + lam * np.eye(len(names)), x.T @ y)))


def test_single_genres_equal_dense_solution(spark):
    rows = ratings(400)
    y = np.array([r[2] for r in rows])
    own = [sorted({g for g in (r[4] or "").split("|") if g}) for r in rows]
    want = solved(own, y - y.mean(), 3.0)
    found = {r.genre: r for r in single_genre_effects(spark.createDataFrame(rows, SCHEMA), 3.0).collect()}
    assert {g: r.effect for g, r in found.items()} == pytest.approx(want)
    for g, r in found.items():
        assert r.n == sum(g in x for x in own) and r["items"] == len({row[1] for row, x in zip(rows, own) if g in x})
    assert single_genre_effects(spark.createDataFrame([(1, 1, 3.0, 0, None)], SCHEMA), 3.0).count() == 0
