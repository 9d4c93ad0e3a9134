"""Packing tokenised documents into fixed-length training sequences.

The packing is bin completion with branch and bound. Only the number of pieces
of each length matters to it, so the search runs on a histogram that never has
more than ``capacity`` entries, whatever the number of documents, and one
chosen filling is applied to as many sequences as the counts allow. The pieces
themselves stay in Spark: each learns its place from its rank among the pieces
of its length.
"""

from __future__ import annotations

import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from biasfit.workspace import materialize

# Words whose ids a task remembers; beyond it the memory is emptied.
REMEMBERED_WORDS = 300_000
# A comma or full stop after a letter or digit, at the end of a word.
CLOSING_MARK = re.compile(r"(?<=[^\W_])([.,])(?=\s|$)")
# Steps of the search after its first packing, fillings that it looks at for one
# sequence, and those among them that it branches into.
SEARCH_NODES = 20_000
FILLINGS_LOOKED_AT = 400
BRANCHES = 4

# The lengths in one sequence, each with how often it occurs.
Filling = tuple[tuple[int, int], ...]

# Byte-level tokenizers write bytes that do not print as the letters from code 256 on.
PRINTING = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTING)}

PIECES = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
    "task int, rank_in_task bigint"
)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """Kept from one task of a worker to the next."""
    return Tokenizer.from_file(path)


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers.

    The tokenizer ignores case and splits at white space, and between letters
    and marks, before it merges letters. So the ids of a text are those of its
    words, one after the other, and most words were seen before.
    """

    def __init__(self, tokenizer_path: str):
        super().__init__()
        self.tokenizer = load_tokenizer(tokenizer_path)

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        if word.isalpha() and unicodedata.is_normalized("NFC", word):
            # Letters alone need no splitting, which takes most of the time.
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
            found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        else:
            found = self[word] = self.ids(word)
        return found

    def of(self, text: str) -> bytes:
        # str.split also cuts at four control characters that the tokenizer keeps, and
        # str.lower treats one letter by its place in the word.
        if any(c in text for c in "\x1c\x1d\x1e\x1f\u03a3"):
            return self.ids(text)
        return b"".join(map(self.__getitem__, CLOSING_MARK.sub(r" \1", text.lower()).split()))


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``capacity`` ids: one per document unless it is longer.

    Null text counts as empty, which leaves only the closing ``end_id``.
    ``rank_in_task`` numbers the pieces of equal length within their task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(tokenizer_path)
        end = np.array([end_id], dtype="<u4").tobytes()
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    n = len(part) // 4
                    rows.append((doc_id, piece, at // 4, n, zlib.crc32(part), task, int(seen[n])))
                    seen[n] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank_in_task"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def undominated_fillings(counts: np.ndarray, room: int) -> list[Filling]:
    """Ways to fill ``room`` from the lengths in ``counts``, least waste first.

    Lengths are tried from the largest. Where one length closes the room
    exactly, every other way to close it is dominated; where some leave no room
    for another, so are all that leave none either and waste more.
    """
    lengths = np.flatnonzero(counts[: room + 1])
    found: list[tuple[int, Filling]] = []
    looked = 0

    def fill(room: int, top: int, taken: Filling) -> None:
        nonlocal looked
        fitting = lengths[: np.searchsorted(lengths, min(room, top), side="right")]
        if not len(fitting):
            found.append((room, taken))
            return
        smallest, least_left = int(fitting[0]), room
        for length in map(int, fitting[::-1]):
            if looked >= FILLINGS_LOOKED_AT or sum(not waste for waste, _ in found) >= BRANCHES:
                return
            most = min(room // length, int(counts[length]))
            for n in range(most, max(0, most - 2), -1):
                left = room - n * length
                if left < smallest:
                    if left >= least_left:
                        continue
                    least_left = left
                looked += 1
                fill(left, length - 1, (*taken, (length, n)))
                if not left:
                    return

    fill(room, room, ())
    return [filling for _, filling in sorted(found, key=lambda f: (f[0], sum(n for _, n in f[1])))[:BRANCHES]]


def complete_bins(histogram: dict[int, int], capacity: int, nodes: int = SEARCH_NODES) -> list[tuple[Filling, int]]:
    """Fillings with the number of sequences that use each, for as few sequences as the search finds.

    Each step opens sequences around the largest length left. The first descent
    takes the best-fitting filling every time and gives the first incumbent;
    later ones replace it when they need fewer sequences. A branch ends once
    its waste exceeds what a better packing could afford, and the search ends
    at the lower bound or after ``nodes`` steps beyond the first descent.
    """
    start = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        start[length] = n
    total = int(start @ np.arange(capacity + 1))
    bound = max(-(-total // capacity), int(start[capacity // 2 + 1 :].sum()))
    best: list[tuple[Filling, int]] = []
    fewest = None
    path: list[tuple[Filling, int]] = []
    # Each entry: depth, counts before the step, waste and sequences before it, its filling.
    stack: list[tuple[int, np.ndarray, int, int, Filling]] = [(0, start, 0, 0, ())]
    while stack and (fewest is None or (fewest > bound and nodes > 0)):
        depth, counts, waste, bins, filling = stack.pop()
        del path[max(0, depth - 1) :]
        if filling:
            times = min(int(counts[length]) // n for length, n in filling)
            counts = counts.copy()
            for length, n in filling:
                counts[length] -= n * times
            waste += times * (capacity - sum(length * n for length, n in filling))
            bins += times
            path.append((filling, times))
        left = np.flatnonzero(counts)
        if not len(left):
            if fewest is None or bins < fewest:
                best, fewest = list(path), bins
            continue
        if fewest is not None:
            nodes -= 1
            if waste > (fewest - 1) * capacity - total:
                continue
        largest = int(left[-1])
        others = counts.copy()
        others[largest] -= 1
        for rest in reversed(undominated_fillings(others, capacity - largest)):
            again = dict(rest)
            again[largest] = again.get(largest, 0) + 1
            stack.append((depth + 1, counts, waste, bins, tuple(sorted(again.items(), reverse=True))))
    return best


def places(fillings: list[tuple[Filling, int]]) -> np.ndarray:
    """One row per run of equal lengths in a filling, ordered by length and first rank:
    length, first rank, first sequence, members of that length per sequence, offset of the first."""
    rows, ranks, sequence = [], {}, 0
    for filling, times in fillings:
        offset = 0
        for length, n in filling:
            rows.append((length, ranks.get(length, 0), sequence, n, offset))
            ranks[length] = ranks.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Packs all documents into sequences of at most ``capacity`` token ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null text
    counts as empty, a repeated row is packed once per row, and an empty table
    gives no sequences. Only documents longer than ``capacity`` are cut. Returns
    per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = materialize(tokenised_pieces(docs, tokenizer_path, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked_tasks = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    # At most ``capacity`` rows.
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = places(complete_bins(histogram, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 50
        keys = table[:, 0] * span + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            row = table[np.searchsorted(keys, length * span + rank, side="right") - 1]
            nth = rank - row[:, 1]
            sequence = row[:, 2] + nth // row[:, 3]
            offset = row[:, 4] + nth % row[:, 3] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    ranked = pieces.join(ranked_tasks, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("rank_in_task")).alias("rank")
    )
    return ranked.mapInArrow(
        place,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint",
    )
