"""Groups of documents that share most of their runs of words, found with an LSH forest.

A document's signature holds the least value of its shingles under each of many
hash functions. The forest keeps the signatures in several sorted orders, each of
which begins with other hash functions. In an order, documents with a long common
prefix are neighbours and are compared first. How far up a region of the order is
searched depends on the region: once its documents hang together, it is done, and
only those that don't are compared with the others that share the shortest prefix.
Signatures only tell which documents may be similar. Links are confirmed on the full
sets of shingles, which are gathered once for each cluster of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biasfit.llm.sides import small_side
from biasfit.llm.simhash import LAST_ID, UPPER_TO_LOWER, WORD
from biasfit.operators.components import smallest_reachable
from biasfit.workspace import materialize

# Two documents that are 80 % alike share the first SHORTEST_PREFIX values of at least
# one order with a probability of 1 - (1 - 0.8 ** 3) ** 16, all but one in 100,000.
ORDERS = 16
SHORTEST_PREFIX = 3
VALUES = ORDERS * SHORTEST_PREFIX
# Equal values from which two signatures may belong to similar documents: five standard
# deviations below what 80 % leads one to expect.
MIN_EQUAL_VALUES = 24
# Signatures, and shingles, that one task compares with one another; larger groups are cut into parts.
SIGNATURES_PER_PART = 4096
SHINGLES_PER_PART = 500_000
SHINGLES_AT_ONCE = 4096

_seeds = np.random.default_rng(1)
MASKS = _seeds.integers(0, 1 << 63, VALUES, dtype=np.uint64)
FACTORS = _seeds.integers(0, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, words_per_shingle: int) -> np.ndarray:
    """Ascending 64-bit hashes of a text's distinct shingles; fewer words than one holds make one."""
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER))
    if not words:
        return np.empty(0, dtype=np.uint64)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - words_per_shingle + 1)].tolist()
    last = ends[min(words_per_shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(line[a:b]) for a, b in zip(starts, last)), dtype=np.uint64, count=len(starts)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of ``hashes`` under each hash function."""
    least = np.full(VALUES, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        mixed = (hashes[at : at + SHINGLES_AT_ONCE, None] ^ MASKS) * FACTORS
        np.minimum(least, mixed.min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def signatures(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, node, signature`` for every row; equal sets have the same ``node``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, found = [], [], []
            for text in batch.column(2):
                hashes = shingles(text.as_py(), words_per_shingle)
                sizes.append(len(hashes))
                nodes.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                found.append(signature(hashes).tobytes() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(nodes, pa.binary()), pa.array(found, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "node", "signature"],
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id bigint, text_key bigint, n_shingles bigint, node binary, signature binary"
    )


def in_parts(rows: DataFrame, sizes: DataFrame, group: str, limit: int) -> DataFrame:
    """``rows`` with ``block``: every two rows of a ``group`` meet in a block, and no block is much larger than twice ``limit``.

    ``sizes`` has ``group`` and ``size``. A group over the limit is cut into parts
    by ``node``, and each pair of parts is a block.
    """
    parts = F.ceil(F.col("size") / limit).cast("int")
    own, other = F.pmod(F.xxhash64("node"), "parts"), F.col("other")
    cut = rows.join(small_side(sizes), group).withColumn("parts", parts)
    paired = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    block = F.xxhash64(group, F.least(own, other), F.greatest(own, other))
    return paired.withColumn("block", block).drop("size", "parts", "other")


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, of batches that are sorted by their first column."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)]
        if waiting and len(blocks) and waiting[-1].column(0)[-1].as_py() != blocks[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for a, b in zip(edges, edges[1:]):
            if a:
                yield pa.Table.from_batches(waiting)
                waiting = []
            if b > a:
                waiting.append(batch.slice(a, b - a))
    if waiting:
        yield pa.Table.from_batches(waiting)


class Clusters:
    """Which of some rows hang together, and the links that make them do so."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def link(self, i: int, others: np.ndarray) -> None:
        """Links ``i`` with those of ``others`` that it does not hang together with yet."""
        for j in others.tolist():
            a, b = self.root[i], self.root[j]
            if a != b:
                self.root[self.root == b] = a
                self.links.append((i, j))

    def apart(self) -> np.ndarray:
        """All rows outside the largest cluster."""
        _, cluster, sizes = np.unique(self.root, return_inverse=True, return_counts=True)
        return np.flatnonzero(cluster != sizes.argmax())


def candidates_in_region(values: np.ndarray, order: int) -> list[tuple[int, int]]:
    """Links between signatures that share the shortest prefix of an order and may belong to similar documents."""
    clusters = Clusters(len(values))
    rotated = np.roll(values, -order * SHORTEST_PREFIX, axis=1)
    neighbours = np.lexsort(rotated[:, ::-1].T)
    near = (values[neighbours[1:]] == values[neighbours[:-1]]).sum(axis=1) >= MIN_EQUAL_VALUES
    for i in np.flatnonzero(near).tolist():
        clusters.link(neighbours[i], neighbours[i + 1 : i + 2])
    for i in clusters.apart().tolist():
        others = np.flatnonzero(clusters.root != clusters.root[i])
        clusters.link(i, others[(values[others] == values[i]).sum(axis=1) >= MIN_EQUAL_VALUES])
    return clusters.links


def candidate_links(nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that connect all documents that may be similar; ``nodes`` has node and signature."""
    prefixes = F.array(
        *[
            F.struct(F.xxhash64(F.lit(i), F.substring("signature", 1 + 12 * i, 12)).alias("region"), F.lit(i).alias("order"))
            for i in range(ORDERS)
        ]
    )
    entries = materialize(nodes.select("node", F.inline(prefixes)), "forest-entries")
    regions = materialize(entries.groupBy("region").agg(F.count("*").alias("size")).where("size > 1"), "forest-regions")
    blocks = in_parts(entries, regions, "region", SIGNATURES_PER_PART).join(nodes, "node")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_block(batches):
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype=np.uint32).reshape(-1, VALUES)
            yield linked(table["node"], candidates_in_region(values, table["order"][0].as_py()))

    ordered = blocks.select("block", "order", "node", "signature").repartition("block").sortWithinPartitions("block", "node")
    return ordered.mapInArrow(run, "a binary, b binary").distinct()


def linked(nodes: pa.ChunkedArray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    names = nodes.to_pylist()
    sides = [pa.array([names[link[side]] for link in links], pa.binary()) for side in (0, 1)]
    return pa.RecordBatch.from_arrays(sides, ["a", "b"])


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all ``sets`` of which two share at least ``percent`` of what they hold together."""
    clusters = Clusters(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    _, members = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(members.max() + 1, dtype=np.int32)
    # In order of size, so that only those that are not too large need to be looked at.
    order = np.argsort(sizes, kind="stable")
    for at, i in enumerate(order.tolist()):
        others = order[at + 1 :]
        others = others[(percent * sizes[others] <= 100 * sizes[i]) & (clusters.root[others] != clusters.root[i])]
        if len(others):
            own = members[starts[i] : starts[i] + sizes[i]]
            held[own] = 1
            ends = np.cumsum(sizes[others])
            # All members of the others, one set after the other.
            places = np.arange(ends[-1]) + np.repeat(starts[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(held[members[places]], ends - sizes[others])
            held[own] = 0
            clusters.link(i, others[100 * shared >= percent * (sizes[i] + sizes[others] - shared)])
    return clusters.links


def confirmed_links(docs: DataFrame, marked: DataFrame, clusters: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` of similar sets that connect all similar ones within ``clusters(node, cluster)``."""
    one_each = marked.groupBy("node").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_key", "n_shingles")).alias("of"))
    wanted = materialize(one_each.join(clusters, "node").select("node", "cluster", "of.*"), "candidates")
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    texts = rows.join(small_side(wanted.drop("n_shingles")), ["id", "text_key"]).select("node", "cluster", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text.as_py(), words_per_shingle).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sets, pa.binary())], ["node", "cluster", "hashes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_block(batches):
            # Repeated rows stand next to each other.
            sets = {node: np.frombuffer(h, dtype=np.uint64) for node, h in zip(table["node"].to_pylist(), table["hashes"].to_pylist())}
            yield linked(pa.chunked_array([pa.array(list(sets), pa.binary())]), similar_sets(list(sets.values()), percent))

    sets = texts.mapInArrow(read, "node binary, cluster binary, hashes binary")
    sizes = materialize(wanted.groupBy("cluster").agg(F.sum("n_shingles").alias("size")), "cluster-sizes")
    blocks = in_parts(sets, sizes, "cluster", SHINGLES_PER_PART)
    ordered = blocks.select("block", "node", "hashes").repartition("block").sortWithinPartitions("block", "node")
    return ordered.mapInArrow(run, "a binary, b binary").distinct()


def similar_documents(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    Two documents are linked when the distinct shingles that both hold are at
    least ``percent`` of those that either holds. ``component_id`` is the smallest
    ``doc_id`` reachable over links, and ``kept`` marks the document that has it.
    A text with fewer words than a shingle is one shingle; one without words, or
    null, is linked with nothing. Repeated rows are copies of one another. Null ids are
    passed over as component ids unless a component has no other. Other columns are ignored.
    """
    marked = materialize(signatures(docs, words_per_shingle), "signatures")
    full = marked.where("n_shingles > 0")
    nodes = materialize(full.groupBy("node").agg(F.first("signature").alias("signature")), "distinct-signatures")
    clusters = materialize(
        smallest_reachable(candidate_links(nodes)).withColumnRenamed("root", "cluster"), "candidate-clusters"
    )
    links = confirmed_links(docs, full, clusters, words_per_shingle, percent)
    roots = materialize(smallest_reachable(links), "similar-documents")
    rows = marked.drop("signature").join(small_side(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("first"))
    return rows.join(firsts, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
