"""The prefix trie of a set of conversations: which ones start with the same turns, and what sharing them saves.

Conversations are dealt out in small shards. A shard indexes its turns
vertically: for each position and turn, a bitset tells which conversations have
that turn there. The trie is walked depth first; a node's bitset, intersected
with the index of the next position, gives its children. The nodes of all shards
are then merged by a digest of their turns, so a beginning that very many
conversations share is counted in every shard before it is added up.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biasfit.workspace import materialize

CONVERSATIONS_PER_SHARD = 4096
# Beginnings by which conversations are brought together, so that a shard holds similar ones.
TURNS_TO_SORT_BY = 3
NODE_COLUMNS = {
    "shard": pa.int64(),
    "at": pa.int32(),
    "last": pa.int32(),
    "parent_at": pa.int32(),
    "node": pa.binary(),
    "parent": pa.binary(),
    "depth": pa.int64(),
    "n": pa.int64(),
    "least": pa.int64(),
    "n_bytes": pa.int64(),
    "ends": pa.list_(pa.int64()),
}
NODE_SCHEMA = (
    "shard bigint, at int, last int, parent_at int, node binary, parent binary, "
    "depth bigint, n bigint, least bigint, n_bytes bigint, ends array<bigint>"
)


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that stand for a turn; the length keeps role and text apart."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


def gather_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` from rows ``conv_id, turn, role, text``: the digest and the text's UTF-8 bytes of each turn, in order.

    Turns are ordered by ``turn``, null first; null role or text counts as empty.
    Equal ``turn`` values are ordered by content, and repeated rows are repeated
    turns. Rows without a ``conv_id`` belong to no conversation. Texts are
    replaced by their digests before they are shuffled.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    facts = F.struct("turn", turn_digest(role, text).alias("digest"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    ordered = F.sort_array(F.collect_list(facts))
    rows = turns.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda x: F.struct(x["digest"], x["n_bytes"])).alias("turns"))


def places(bits: int) -> Iterator[int]:
    """The places of the bits that are set."""
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_trie(ids: list[int], turns: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """The nodes of some conversations' trie, parents before children: ``NODE_COLUMNS`` after ``shard``.

    ``ids`` are in ascending order, so the lowest bit of a node is its smallest member.
    """
    holders: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for position, turn in enumerate(own):
            holders[position, turn] |= 1 << i
        ended[len(own)] |= 1 << i
    nodes: list[list] = []
    todo = [((1 << len(ids)) - 1, 0, b"", b"", -1)]
    while todo:
        members, depth, node, parent, parent_at = todo.pop()
        at, first = len(nodes), next(places(members))
        done = members & ended.get(depth, 0)
        n_bytes = sizes[first][depth - 1] if depth else 0
        nodes.append(
            [at, at, parent_at, node, parent, depth, members.bit_count(), ids[first], n_bytes, [ids[i] for i in places(done)]]
        )
        rest = members ^ done
        while rest:
            turn = turns[next(places(rest))][depth]
            child = rest & holders[depth, turn]
            rest ^= child
            todo.append((child, depth + 1, hashlib.md5(node + turn).digest(), node, at))
    # The last node below each one, from the leaves up.
    for own in reversed(nodes):
        if own[2] >= 0:
            nodes[own[2]][1] = max(nodes[own[2]][1], own[1])
    yield from nodes


def shard_nodes(conversations: DataFrame) -> DataFrame:
    """The tries of all shards, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        waiting: list[tuple] = []

        def build(rows: list[tuple]) -> pa.RecordBatch:
            nonlocal shard
            shard += 1
            ids, turns = zip(*sorted(rows, key=lambda row: row[0]))
            found = shard_trie(
                list(ids), [[t["digest"] for t in own] for own in turns], [[t["n_bytes"] for t in own] for own in turns]
            )
            columns = zip(*((shard, *node) for node in found))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, NODE_COLUMNS.values())], list(NODE_COLUMNS))

        for batch in batches:
            waiting += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            while len(waiting) >= CONVERSATIONS_PER_SHARD:
                yield build(waiting[:CONVERSATIONS_PER_SHARD])
                waiting = waiting[CONVERSATIONS_PER_SHARD:]
        if waiting:
            yield build(waiting)

    beginning = [F.get("turns", F.lit(i))["digest"] for i in range(TURNS_TO_SORT_BY)]
    no_turns = F.array().cast(conversations.schema["turns"].dataType)
    rows = conversations.where("conv_id is not null").select("conv_id", F.coalesce("turns", no_turns).alias("turns"))
    placed = materialize(rows, "conversations")
    # The id splits a beginning that very many conversations share.
    return materialize(
        placed.repartitionByRange(*beginning, "conv_id").sortWithinPartitions(*beginning, "conv_id").mapInArrow(run, NODE_SCHEMA),
        "shard-nodes",
    )


def end_digests(shards: DataFrame) -> DataFrame:
    """``node, ends_sha256`` for nodes at which conversations end: their ids in ascending order, joined by commas.

    The ids of a node are read in order and never held together, whatever their number.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for own, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if digest:
                        found.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256(str(conv_id).encode())
                else:
                    digest.update(b",%d" % conv_id)
            if found:
                yield pa.RecordBatch.from_pylist([{"node": a, "ends_sha256": b} for a, b in found])
        if digest:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}])

    ends = shards.select("node", F.explode("ends").alias("conv_id"))
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def below(shard: pd.DataFrame) -> pd.DataFrame:
    """What each node of a shard has in its subtree; a node found in several shards counts in the one that owns it."""
    shard = shard.sort_values("at")
    own = (shard["shard"] == shard["owner"]).to_numpy()
    at, last, parent = (shard[c].to_numpy() for c in ("at", "last", "parent_at"))

    def subtree(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(np.where(own, values, 0))))
        return sums[last + 1] - sums[at]

    conv_id = shard["conv_id"].to_numpy()
    return pd.DataFrame(
        {
            "node": shard["node"],
            "parent_conv_id": pd.array(np.where(parent >= 0, conv_id[parent], 0), dtype="Int64").copy(),
            "n_leaves": subtree((shard["n_children"] == 0).to_numpy().astype(np.int64)),
            "saved_tokens": subtree(((shard["n_convs"] - 1) * shard["n_bytes"]).to_numpy()),
        }
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of ``conversations(conv_id, turns)``, from the empty one (depth 0) on.

    ``turns`` is as ``gather_turns`` makes it; conversations without turns (an
    empty or null array) end at the root. Returns ``conv_id`` (the smallest that starts so),
    ``depth``, ``parent_conv_id`` (that of the node above; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the
    subtree, itself included), ``saved_tokens`` (bytes of text that need not be
    worked out again, summed over the subtree) and ``ends_sha256`` (digest of the
    ids that end here). Each row counts as a conversation, except those without
    ``conv_id``; no conversations give no rows; other columns are ignored.
    """
    shards = shard_nodes(conversations)
    merged = shards.groupBy("node").agg(
        F.min(F.struct("least", "shard")).alias("first"),
        F.first("parent").alias("parent"),
        F.first("depth").alias("depth"),
        F.first("n_bytes").alias("n_bytes"),
        F.sum("n").alias("n_convs"),
    )
    merged = materialize(merged, "trie-nodes")
    children = merged.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = materialize(
        merged.join(children, "node", "left").select(
            "node",
            F.col("first.least").alias("conv_id"),
            F.col("first.shard").alias("owner"),
            "depth",
            "n_bytes",
            "n_convs",
            F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children"),
        ),
        "trie-children",
    )
    placed = shards.select("shard", "at", "last", "parent_at", "node").join(
        nodes.select("node", "conv_id", "owner", "n_bytes", "n_convs", "n_children"), "node"
    )
    sums = (
        placed.groupBy("shard")
        .applyInPandas(below, "node binary, parent_conv_id bigint, n_leaves bigint, saved_tokens bigint")
        .groupBy("node")
        .agg(
            F.first("parent_conv_id").alias("parent_conv_id"),
            F.sum("n_leaves").alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )
    )
    nobody = hashlib.sha256().hexdigest()
    return (
        nodes.join(sums, "node")
        .join(end_digests(shards), "node", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(nobody)).alias("ends_sha256"),
        )
    )
