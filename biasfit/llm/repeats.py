"""Removing byte strings that repeat earlier ones, across a collection of any size.

The work is that of sorting all suffixes and comparing neighbours, done by
induction from a sample of them. In every string of ``length`` bytes one place
is sampled by its content alone, so equal strings are sampled at the same place.
Each sampled suffix is carried as a tuple: the name (hash) of the bytes at the
place, the name of all the strings that this sample stands for, and where they
are. Spark sorts the tuples on disk, in which state they can be far larger than
memory. Neighbours with both names equal repeat as a whole. Those that share
only the first name are resolved in two finer sorts, first in groups of strings
and then string by string. From these verdicts the repeated bytes of all other
suffixes follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biasfit.llm.sides import small_side
from biasfit.workspace import materialize

# Bytes that are worked on together, and the bytes at a sampled place that name it.
CHUNK = 1 << 19
NAMED_BYTES = 32
# Neighbouring strings that are compared as a group, by the bytes they all hold.
GROUPED = 8
PLACE_BITS = np.uint64(22)
NO_ID = -(1 << 63)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@cache
def hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the powers of an odd base and of its inverse."""
    values = np.random.default_rng(11).integers(0, 1 << 64, 256, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15
    powers = [np.cumprod(np.full(CHUNK + 1, b, dtype=np.uint64)) for b in (base, pow(base, -1, 1 << 64))]
    return values, *[np.concatenate((np.ones(1, dtype=np.uint64), p)) for p in powers]


class Hashes:
    """64-bit names of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = hash_tables()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + length] - self.sums[start]) * self.inverse[start])


def least_ahead(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from the first on."""
    size = 1
    while 2 * size <= width:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    rest = width - size
    return np.minimum(keys[: len(keys) - rest], keys[rest:]) if rest else keys


def sampled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The sample of several texts that lie in ``data`` one after another.

    Returns, for each sampled place, its name, the name of the strings it stands
    for, the start of the first of them, their number (they begin at consecutive
    bytes), and how far after the first start the place lies.
    """
    hashes = Hashes(data)
    names = hashes(np.arange(len(data) - NAMED_BYTES + 1), NAMED_BYTES)
    places = np.arange(len(names), dtype=np.uint64)
    # Where names tie, the first place wins.
    keys = least_ahead((names >> PLACE_BITS << PLACE_BITS) | places, length - NAMED_BYTES + 1)
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    long = ends - starts >= length
    inside[starts[long]] += 1
    inside[ends[long] - length + 1] -= 1
    first = np.flatnonzero(np.cumsum(inside[: len(keys)]))
    place = (keys[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    begins = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (first[1:] != first[:-1] + 1)))[: len(first)])
    n = np.diff(np.append(begins, len(first)))
    start, place = first[begins], place[begins]
    shape = ((place - start) << 32 | n).astype(np.uint64)
    return names[place], mixed(hashes(start, n + length - 1) ^ mixed(shape)), start, n, place - start


def chunks(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts of up to ``CHUNK`` bytes: data, starts, ends, index of each text, bytes of it that came before.

    A longer text is cut into parts that overlap by one byte less than ``length``.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), CHUNK - length + 1):
            part = text[at : at + CHUNK]
            if size + len(part) > CHUNK:
                yield joined(parts)
                parts, size = [], 0
            parts.append((i, at, part))
            size += len(part)
    if parts:
        yield joined(parts)


def joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for _, _, p in parts])
    starts = ends - np.array([len(p) for _, _, p in parts])
    data = np.frombuffer(b"".join(p for _, _, p in parts), dtype=np.uint8)
    return data, starts, ends, np.array([i for i, _, _ in parts]), np.array([at for _, at, _ in parts])


def text_bytes(column: pa.Array) -> list[bytes]:
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def sample_documents(docs: DataFrame, length: int) -> DataFrame:
    """The sampled suffixes of all texts.

    ``known`` marks samples that stand for the same strings as one further up in
    the same text. They repeat whatever else the collection holds, so they need
    not meet their equals: a text of one endless pattern would fill a task with them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, tags = (batch.column(i).to_numpy() for i in (0, 1))
            for data, starts, ends, index, before in chunks(text_bytes(batch.column(2)), length):
                if len(data) < length:
                    continue
                name, strings, start, n, place = sampled(data, starts, ends, length)
                text = np.searchsorted(ends, start, side="right")
                order = np.lexsort((text, strings))
                known = np.zeros(len(order), dtype=bool)
                known[order[1:]] = (np.diff(strings[order]) == 0) & (np.diff(text[order]) == 0)
                name = np.where(known, mixed(strings + start.astype(np.uint64)), name)
                start = start - starts[text] + before[text]
                columns = (name.view(np.int64), strings.view(np.int64), ids[index[text]], tags[index[text]], start, n, place, known)
                kinds = [pa.int64()] * 3 + [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds)],
                    ["name", "strings", "id", "tag", "start", "n", "place", "known"],
                )

    return docs.select("id", "tag", "text").mapInArrow(
        run, "name bigint, strings bigint, id bigint, tag int, start bigint, n int, place int, known boolean"
    )


def finer(docs: DataFrame, unclear: DataFrame, length: int, group: int) -> DataFrame:
    """The strings of ``unclear`` in groups of up to ``group``, named by the bytes that all of a full group hold.

    Groups are counted from the sampled place, so equal strings are in equal groups.
    """
    runs = F.collect_set(F.struct("start", "n", "place"))
    asked = materialize(unclear.groupBy("id", "tag").agg(runs.alias("runs")), "unclear-strings")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, tag, text, runs in zip(*(batch.column(i) for i in (0, 1)), text_bytes(batch.column(2)), batch.column(3)):
                first, n, place = (runs.values.field(i).to_numpy() for i in (0, 1, 2))
                place = np.repeat(first + place, n)
                start = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
                # All strings of a group begin within ``group`` bytes up to ``last``.
                last = place - (place - start) // group * group
                for data, _, _, _, before in chunks([text], length):
                    inside = (start >= before[0]) & (start + length <= before[0] + len(data))
                    own, ends, around = start[inside], last[inside], place[inside]
                    change = (np.diff(ends) != 0) | (np.diff(around) != 0) | (np.diff(own) != 1)
                    new = np.flatnonzero(np.concatenate(([True], change))[: len(own)])
                    name = Hashes(data)(ends[new] - before[0], length - group + 1)
                    columns = (
                        mixed(name ^ (around[new] - ends[new]).astype(np.uint64)).view(np.int64),
                        np.full(len(new), doc.as_py()),
                        np.full(len(new), tag.as_py(), dtype=np.int32),
                        own[new],
                        np.diff(np.append(new, len(own))).astype(np.int32),
                        (around[new] - own[new]).astype(np.int32),
                    )
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["name", "id", "tag", "start", "n", "place"])

    return (
        docs.join(small_side(asked), ["id", "tag"])
        .select("id", "tag", "text", "runs")
        .mapInArrow(run, "name bigint, id bigint, tag int, start bigint, n int, place int")
    )


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """``id, tag, start, n``: at ``n`` consecutive bytes from ``start`` on begin strings found earlier."""
    samples = sample_documents(docs, length).repartition("name")
    same_name = Window.partitionBy("name")
    # Rows that repeat a document have equal places and so equal ranks.
    in_order = Window.partitionBy("name", "strings").orderBy("id", "tag", "start")
    judged = materialize(
        samples.withColumn("rank", F.rank().over(in_order))
        .withColumn("mixed", F.min("strings").over(same_name) != F.max("strings").over(same_name))
        .withColumn("repeated", (F.col("rank") > 1) | F.col("known"))
        .where("repeated or mixed")
        .select("id", "tag", "start", "n", "place", "repeated"),
        "judged-samples",
    )
    groups = finer(docs, judged.where("not repeated"), length, GROUPED)
    shared = groups.withColumn("times", F.count("*").over(same_name)).where("times > 1")
    singles = finer(docs, shared, length, 1)
    later = singles.withColumn("rank", F.rank().over(same_name.orderBy("id", "tag", "start"))).where("rank > 1")
    columns = ["id", "tag", "start", "n"]
    return judged.where("repeated").select(columns).unionByName(later.select(columns))


def removed_bytes(strings: DataFrame, length: int) -> DataFrame:
    """``id, tag, spans``: the maximal runs of bytes that the repeated strings cover, as starts and ends in turn."""
    by_text = strings.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for runs in batch.column(2):
                start, n = (runs.values.field(i).to_numpy() for i in (0, 1))
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + n + length - 1)[order])
                new = np.flatnonzero(np.concatenate(([True], start[1:] > end[:-1])))
                spans.append(np.stack((start[new], end[np.append(new[1:], len(end)) - 1]), axis=1).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spans, pa.list_(pa.int64()))], ["id", "tag", "spans"])

    return materialize(by_text.mapInArrow(run, "id bigint, tag int, spans array<bigint>"), "removed-bytes")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Removes every byte that lies in a ``length``-byte string which also starts earlier.

    ``docs`` needs ``doc_id`` and ``text``; texts are taken as UTF-8, null as
    empty. Earlier means in a smaller ``doc_id`` or further up in the same text;
    strings end with their text and are judged on the input. A null id comes
    first; rows that repeat an id and its text are one document and get equal
    results. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept,
    the remaining bytes.
    """
    marked = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.hash("text").alias("tag"), F.coalesce("text", F.lit("")).alias("text")
    )
    removed = removed_bytes(repeated_strings(marked.select("id", "tag", "text"), length), length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0), text_bytes(batch.column(1)), batch.column(2)):
                edges = [0, *(spans.as_py() or []), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                n_spans = len(edges) // 2 - 1
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest(), kept))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return (
        marked.join(small_side(removed), ["id", "tag"], "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary")
    )
