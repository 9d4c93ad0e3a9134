"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within the radius agree on some of the blocks their bits are cut
into, so only those that share such blocks are compared. The comparison is
bit-sliced: the fingerprints of a task lie in 64 vertical planes, one per bit,
and one pass over the planes updates the distances of 64 pairs per machine word
with carry-save counters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biasfit.llm.sides import small_side
from biasfit.operators.components import smallest_reachable
from biasfit.workspace import materialize

BITS = 64
LAST_ID = (1 << 63) - 1
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
UPPER_TO_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' XXH64 values (seed 42).

    Repeated shingles count each time. Fewer words than a shingle holds make
    one shingle; no word, or null text, gives 0.
    """
    words = WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(UPPER_TO_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_intdigest(line, 42)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - words_per_shingle + 1].tolist()
    digest = xxhash.xxh64_digest
    joined = b"".join([digest(line[a:b], 42) for a, b in zip(starts, ends[words_per_shingle - 1 :].tolist())])
    hashes = np.frombuffer(joined, dtype=np.uint8).reshape(-1, 8)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at : at + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """``doc_id, text_key, fingerprint`` (a signed 64-bit integer) for every row; ``text_key`` is a hash of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_py(), words_per_shingle) for t in batch.column(2)), dtype=np.uint64, count=len(batch)
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found.view(np.int64))], ["doc_id", "text_key", "fingerprint"]
            )

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def agreeing_blocks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree under at least one.

    The bits are cut into ``radius + 3`` blocks. At most ``radius`` of them hold
    a differing bit, so some three agree; each mask covers one choice of three.
    """
    edges = [BITS * i // (radius + 3) for i in range(radius + 4)]
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(blocks, 3)]


def close_pairs(keys: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes of pairs with equal ``keys`` (sorted) whose ``prints`` differ in at most ``radius`` bits.

    Row i is compared with row i + 1 for all i at once, then with i + 2, and so
    on for the rows whose key has that many. Words of 64 pairs are dropped as soon
    as all their distances exceed the radius.
    """
    n = len(keys)
    words = -(-n // 64)

    def pack(bits: np.ndarray) -> np.ndarray:
        filled = np.zeros(words * 64, dtype=np.uint8)
        filled[: len(bits)] = bits
        return np.packbits(filled, bitorder="little").view(np.uint64)

    planes = [pack((prints >> np.uint64(b)) & np.uint64(1)) for b in range(BITS)]
    ends = np.searchsorted(keys, keys, side="right")
    rows = np.arange(n)
    for by in range(1, n):
        rows = rows[rows + by < ends[rows]]
        if not len(rows):
            return
        active, word = np.unique(rows // 64, return_inverse=True)
        beyond = np.full(len(active), FULL)
        np.bitwise_and.at(beyond, word, ~(np.uint64(1) << (rows % 64).astype(np.uint64)))
        # counters[j] holds bit j of the 64 distances of each word.
        counters = [np.zeros(len(active), dtype=np.uint64) for _ in range(radius.bit_length())]
        for b, plane in enumerate(planes):
            at, bits = active + by // 64, by % 64
            low = plane[np.minimum(at, words - 1)]
            other = low if not bits else (low >> np.uint64(bits)) | (plane[np.minimum(at + 1, words - 1)] << np.uint64(64 - bits))
            carry = plane[active] ^ other
            for j, counter in enumerate(counters):
                counters[j], carry = counter ^ carry, counter & carry
            beyond |= carry
            if radius + 1 < 1 << len(counters):
                over = FULL
                for j, counter in enumerate(counters):
                    over = over & (counter if (radius + 1) >> j & 1 else ~counter)
                beyond = beyond | over
            if b % 8 == 7:
                keep = beyond != FULL
                if not keep.all():
                    active, beyond, counters = active[keep], beyond[keep], [c[keep] for c in counters]
                if not len(active):
                    break
        if len(active):
            near = np.unpackbits((~beyond).view(np.uint8), bitorder="little").reshape(-1, 64)
            row, bit = np.nonzero(near)
            first = active[row] * 64 + bit
            yield first, first + by


def whole_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches in order of ``key``, cut anew so that the rows of a key are never divided."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch["key"].iloc[-1]
        start = int(batch["key"].searchsorted(last))
        if held and (start or held[-1]["key"].iloc[-1] != last):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif start:
            yield batch.iloc[:start]
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints within ``radius`` bits that connect all such pairs.

    ``prints`` has one column, ``fingerprint``, without repeats. A key fixes more
    than half of the bits, which bounds how many fingerprints can share it,
    however many documents there are. Of the pairs
    found among fingerprints that share a key, only those that connect new ones
    are returned, so the result grows with the fingerprints and not with the pairs.
    A task holds a batch of rows and the rest of its last key at a time.
    """
    masks = agreeing_blocks(radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"),
    )

    def connect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for table in whole_keys(batches):
            table = table[table.duplicated("key", keep=False)]
            keys, prints = table["key"].to_numpy(), table["fingerprint"].to_numpy()
            root = np.arange(len(keys))

            def find(i: int) -> int:
                while root[i] != i:
                    root[i] = root[root[i]]
                    i = root[i]
                return i

            kept: list[tuple[int, int]] = []
            for first, second in close_pairs(keys, prints.view(np.uint64), radius):
                new = root[first] != root[second]
                for i, j in zip(first[new].tolist(), second[new].tolist()):
                    a, b = find(i), find(j)
                    if a != b:
                        root[b] = a
                        kept.append((i, j))
            if kept:
                pairs = np.array(kept)
                yield pd.DataFrame({"a": prints[pairs[:, 0]], "b": prints[pairs[:, 1]]})

    in_order = keyed.repartition("key").sortWithinPartitions("key")
    return in_order.mapInPandas(connect, "a bigint, b bigint").distinct()


def grouped(docs: DataFrame, words_per_shingle: int, radius: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, root``: rows with equal ``root`` are linked, over others if need be."""
    marked = materialize(fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = materialize(marked.select("fingerprint").distinct(), "distinct-fingerprints")
    roots = smallest_reachable(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return marked.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits, and ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows give repeated results; null ids are passed over as component
    ids unless a component has no other. ``fingerprint`` has 16 hex digits.
    """
    rows = grouped(docs, words_per_shingle, radius)
    firsts = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(firsts, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest ``doc_id``.

    All columns stay. A null id counts as the largest; of rows that repeat the
    chosen document, one stays.
    """
    identity = [F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"), "text_key"]
    chosen = grouped(docs, words_per_shingle, radius).groupBy("root").agg(F.min(F.struct(*identity)).alias("kept"))
    chosen = materialize(chosen.select("kept.*"), "kept-documents")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    kept = rows.select("row", *identity).join(small_side(chosen), ["id", "text_key"])
    # Only repeated rows need to be compared as a whole.
    repeated = docs.select("doc_id", F.xxhash64("text").alias("text_key")).select(*identity)
    repeated = materialize(repeated.groupBy("id", "text_key").count().where("count > 1").drop("count"), "repeated-rows")
    marked = kept.join(small_side(repeated).withColumn("again", F.lit(True)), ["id", "text_key"], "left")
    single = marked.where("again is null").select("row")
    return single.unionByName(marked.where("again").dropDuplicates(["id", "text_key"]).select("row")).select("row.*")
