"""Exact top-k search by inner product without random access.

Every component of the stored vectors is a sorted list. The lists are read from
their best end, a stretch at a time; after each stretch every vector has a
lower and an upper bound on its score: what was read of it, plus the worst and
the best that its unread components can still be. A query stops once no vector
outside its k best can reach them, and only then are the scores of the vectors
still in question worked out in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biasfit.workspace import materialize

# Stored vectors in one set of sorted lists, and queries that read it together.
ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 2048
# Shares of each list that have been read after each stretch.
STRETCHES = (0.7, 0.8, 0.9, 0.95)
# A query stops reading once this share of a block's vectors, or less, is still in question.
RIVALS_TO_RESOLVE = 0.05


def score_bounds(
    queries: np.ndarray, rows: np.ndarray, lists: np.ndarray, place: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each query with each row, once ``depth`` entries of every list are read.

    ``lists`` are the sorted components of ``rows``, ``place`` is where each component stands in its list.
    """
    n = len(rows)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    # Positive weights read a list from its top, negative ones from its bottom.
    from_top, from_bottom = place >= n - depth, place < depth
    lower = up @ np.where(from_top, rows, lists[0]).T + down @ np.where(from_bottom, rows, lists[-1]).T
    upper = up @ np.where(from_top, rows, lists[n - depth]).T + down @ np.where(from_bottom, rows, lists[depth - 1]).T
    return lower, upper


def best_of_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query index, row index, score`` of each query's k best rows, those with its own id left out.

    ``rows`` must be in order of their ids, so that ties go to the smaller one.
    """
    n = len(rows)
    order = np.argsort(rows, axis=0, kind="stable")
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(n)[:, None], axis=0)
    lists = np.take_along_axis(rows, order, axis=0)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def finish(which: np.ndarray, at: np.ndarray) -> None:
        """Works out the scores of the rows ``at`` and keeps the k best of each query."""
        scores = queries[which] @ rows[at].T
        scores[row_ids[at] == query_ids[which][:, None]] = -np.inf
        edge = np.partition(scores, len(at) - k, axis=1)[:, len(at) - k] if len(at) > k else np.full(len(which), -np.inf)
        q, r = np.nonzero((scores >= edge[:, None]) & (scores > -np.inf))
        score = scores[q, r]
        best = np.lexsort((r, -score, q))
        q, r, score = q[best], r[best], score[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((which[q[rank < k]], at[r[rank < k]], score[rank < k]))

    still_open = np.arange(len(queries))
    for share in STRETCHES if n > 16 * k else ():
        lower, upper = score_bounds(queries[still_open], rows, lists, place, int(n * share))
        own = row_ids == query_ids[still_open][:, None]
        lower[own] = upper[own] = -np.inf
        kth = np.partition(lower, n - k, axis=1)[:, n - k]
        rivals = upper >= kth[:, None]
        done = rivals.sum(axis=1) <= n * RIVALS_TO_RESOLVE
        for i in np.flatnonzero(done):
            finish(still_open[i : i + 1], np.flatnonzero(rivals[i]))
        still_open = still_open[~done]
        if not len(still_open):
            break
    if len(still_open):
        # The last stretch reads the lists to their ends, which completes every score.
        finish(still_open, np.arange(n))
    return tuple(np.concatenate(x) for x in zip(*found))


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector`` with components floor(scale * x); vectors with a null or non-finite one are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    sound = F.forall("x", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    whole = F.transform("x", lambda v: F.floor(v * scale).cast("double"))
    return (
        vectors.select("vec_id", x.alias("x"))
        .where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & sound)
        .select("vec_id", whole.alias("vector"))
    )


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on ``vec_id``. Components are multiplied by ``scale`` and rounded down, so
    scores are exact integers. Vectors that are null or have a null or
    non-finite component take no part. Rows with a query's own id, or with
    another number of components, are not compared with it. An id that repeats
    is one query (with its least vector), while each of its rows can be found. Fewer than ``k`` others give all of them.
    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id. Other columns are
    ignored, whatever their names; an empty table gives no rows.
    """
    stored = materialize(scaled_vectors(vectors, scale), "vectors")
    queries = stored.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-stored.count() // ROWS_PER_BLOCK) or 1
    query_blocks = -(-queries.count() // QUERIES_PER_BLOCK) or 1

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    rows = stored.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    asked = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))

    def compare(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("vec_id", kind="stable")
        ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        q, r, score = best_of_block(np.stack(asked["vector"]), query_ids, np.stack(rows["vector"]), ids, k)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[r], "score": score.astype("int64")})

    keys = ("block", "query_block", F.size("vector"))
    found = asked.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(compare, "query_id bigint, vec_id bigint, score bigint")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
