"""Removing lines that repeat an earlier line of the collection, exactly or up to a few edits.

Near copies are found with a segment-partition join. A line is cut into one
segment more than the edits allowed, so a line within that distance keeps one
segment whole. Segments are indexed with the length of their line; a line looks
up only those substrings that can line up with a segment of a line of the same
or a slightly smaller length. Longer lines may differ in more edits. They also
meet by the least hashes of their runs of three words, of which edits that leave
most words whole leave some. Only lines of similar length meet, and lines that meet
in several places of the index are brought together once. They are compared by letters first, and only the texts of those that are still alike are brought together, to
be verified with a banded bit-parallel edit distance.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biasfit.llm.minhash import by_block, in_parts
from biasfit.llm.quality import let, with_text
from biasfit.llm.sides import small_side
from biasfit.workspace import materialize, planned_bytes

MAX_EDITS = 2
# Lines shorter than this are compared for equality only: two edits can change what they say.
MIN_CHARS_FOR_EDITS = 40
# Each so many characters beyond that allow one edit, where this gives more than the edits of short lines.
CHARS_PER_EDIT = 10
# Least hashes of runs of words by which a line is found that may differ in more edits.
HASHES_PER_LINE = 12
# Lines of one index entry that are compared in one piece of work.
LINES_PER_BLOCK = 2000
# Numbers into which letters, and runs of three letters, are sorted to compare how often lines hold them.
LETTER_CLASSES, RUN_CLASSES = 64, 1024
NO_ID = -(1 << 63)
# Lines whose keys are worked out together, and words whose hashes a task remembers.
LINES_AT_ONCE, REMEMBERED_WORDS = 1000, 300_000
# Lines that a task remembers, so as not to index them again.
REMEMBERED_LINES = 500_000
# The index is dealt into buckets by key, one for so many bytes of text. A task collects so many entries before it deals them out.
BYTES_PER_BUCKET, MIN_BUCKETS, MAX_BUCKETS = 2 << 20, 256, 1 << 23
ENTRIES_PER_PACK = 1_000_000
KEY_BYTES, LENGTH_BYTES, NODE_BYTES = 5, 2, 8
# Pairs of lines whose runs of letters are compared at once.
PAIRS_AT_ONCE = 4096


@cache
def segment_places(length: int, edits: int) -> list[tuple[int, int, int, bool]]:
    """``start, end, seed, is_segment`` for a line's own segments and the substrings that it looks up.

    ``seed`` tells the length of the line and the segment that the piece stands for.
    """
    parts, places = edits + 1, []
    for shorter in range(parts):
        base, longer = divmod(length - shorter, parts)
        for i in range(parts):
            # The last ``longer`` segments have one character more.
            size, start = base + (i >= parts - longer), i * base + max(0, i - (parts - longer))
            # A segment can move by the edits before it, and by those that must come after it.
            for move in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                at = start + move
                places.append((at, at + size, (length - shorter) * parts + i, shorter == 0 and move == 0))
    return places


class WordHashes(dict):
    """The hash of each word, worked out once."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def least_word_keys(lines: list[str], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """``line, key``: the least hashes of each line's runs of three words. ``line`` is an index."""
    if not lines:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    # Two zeros after each line keep its runs apart from the next one's; they count in lines of fewer than three words.
    words = [[hashes[word] for word in line.split(" ")] for line in lines]
    sizes = np.array([len(own) for own in words])
    flat = np.array([h for own in words for h in (*own, 0, 0)], dtype=np.uint64)
    line = np.repeat(np.arange(len(lines)), sizes + 2)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes + 2) - sizes - 2, sizes + 2)
    runs = flat.copy()
    for by in (1, 2):
        runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
        runs[:-by] += flat[by:]
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    whole = place < np.maximum(sizes - 2, 1)[line]
    line, runs = line[whole], runs[whole]
    order = np.lexsort((runs, line))
    line, runs = line[order], runs[order]
    new = np.append(True, (line[1:] != line[:-1]) | (runs[1:] != runs[:-1]))
    line, runs = line[new], runs[new]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    return line[rank < HASHES_PER_LINE], runs[rank < HASHES_PER_LINE]


def index_keys(nodes: np.ndarray, texts: list[str], edits: int, hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """``key, node, n_chars, is_segment``: where the lines ``texts`` stand in the index, and what they look up there."""
    digest, keys = xxhash.xxh3_64_intdigest, []
    pieces = [(line, segment_places(len(line), edits)) for line in texts]
    for line, places in pieces:
        if line.isascii():
            whole = line.encode()
            keys += [digest(whole[a:b], seed) for a, b, seed, _ in places]
        else:
            keys += [digest(line[a:b].encode("utf-8", "surrogatepass"), seed) for a, b, seed, _ in places]
    indexed = [is_segment for _, places in pieces for _, _, _, is_segment in places]
    longer = [i for i, x in enumerate(texts) if len(x) >= MIN_CHARS_FOR_EDITS + (edits + 1) * CHARS_PER_EDIT]
    line, by_words = least_word_keys([texts[i] for i in longer], hashes)
    owners = np.concatenate((np.repeat(np.arange(len(texts)), [len(places) for _, places in pieces]), np.array(longer, dtype=np.int64)[line]))
    n_chars = np.array([len(x) for x in texts], dtype=np.int64)
    flags = np.concatenate((np.array(indexed, dtype=bool), np.ones(len(line), dtype=bool)))
    return np.concatenate((np.array(keys, dtype=np.uint64), by_words)), nodes[owners], n_chars[owners], flags


def packed(keys: np.ndarray, nodes: np.ndarray, n_chars: np.ndarray, flags: np.ndarray, buckets: int) -> pa.RecordBatch:
    """``bucket, keys, lengths, nodes``: index entries, with those of one bucket side by side in one row.

    An entry's key takes five bytes: within a bucket, 39 bits tell keys apart. The last bit is the flag.
    Lengths beyond two bytes are cut, which makes no two lines more different.
    """
    bucket = ((keys >> np.uint64(40)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, short = bucket[order], (keys[order] << np.uint64(1) | flags[order]).astype("<u8")
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = np.append(starts, len(bucket))

    def side_by_side(values: np.ndarray, size: int) -> pa.Array:
        content = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :size])
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((ends * size).astype(np.int32)), pa.py_buffer(content)])

    lengths = np.minimum(n_chars[order], 65535).astype("<u8")
    columns = [pa.array(bucket[starts]), side_by_side(short, KEY_BYTES), side_by_side(lengths, LENGTH_BYTES), side_by_side(nodes[order], NODE_BYTES)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "keys", "lengths", "nodes"])


def met_in_bucket(table: pa.Table, edits: int) -> pa.RecordBatch:
    """``key, node, size, company`` of the entries of one bucket's ``packed`` rows whose key is indexed and has several lines.

    The lines of a key are parted wherever the next longer one is too long to be a near
    copy of any before it. ``company`` is the same wherever the same lines meet.
    """

    def numbers(column: str, size: int) -> np.ndarray:
        content = np.frombuffer(b"".join(table[column].to_pylist()), dtype=np.uint8).reshape(-1, size)
        whole = np.zeros((len(content), 8), dtype=np.uint8)
        whole[:, :size] = content
        return whole.view("<i8").ravel()

    keys, n_chars, nodes = numbers("keys", KEY_BYTES), numbers("lengths", LENGTH_BYTES), numbers("nodes", NODE_BYTES)
    order = np.lexsort((nodes, n_chars, keys >> 1))
    flags, keys, n_chars, nodes = keys[order] & 1, keys[order] >> 1, n_chars[order], nodes[order]
    new_key = np.append(True, keys[1:] != keys[:-1])
    new = new_key | np.append(True, nodes[1:] != nodes[:-1])
    indexed = np.maximum.reduceat(flags, np.flatnonzero(new_key))[np.cumsum(new_key) - 1] > 0
    new_part = new_key | np.append(True, n_chars[1:] - n_chars[:-1] > allowed_edits(n_chars[:-1], edits))
    starts, of = np.flatnonzero(new_part), np.cumsum(new_part) - 1
    size, company = np.add.reduceat(new.astype(np.int64), starts), np.add.reduceat(np.where(new, nodes, 0), starts)
    met = new & (size[of] > 1) & indexed
    bucket = table["bucket"][0].as_py() << 39
    columns = [keys[met] | bucket, nodes[met], size[of][met], company[of][met]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "node", "size", "company"])


def met_lines(lines: DataFrame, edits: int) -> DataFrame:
    """``key, node, size, company``: the lines of ``lines(line_hash, line)`` that meet others in the index, and how many meet there.

    Nearly all entries meet nothing. They are shuffled once, in rows of many, and dropped.
    ``company`` tells which lines meet, as the same ones often do under many keys.
    """
    buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, planned_bytes(lines) // BYTES_PER_BUCKET))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen, waiting, n_waiting = WordHashes(), set(), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, LINES_AT_ONCE):
                part = batch.slice(at, LINES_AT_ONCE)
                nodes, texts = part.column(0).to_numpy(), part.column(1)
                if len(seen) > REMEMBERED_LINES:
                    seen.clear()
                new = [i for i, node in enumerate(nodes.tolist()) if not (node in seen or seen.add(node))]
                if new:
                    waiting.append(index_keys(nodes[new], texts.take(pa.array(new)).to_pylist(), edits, hashes))
                    n_waiting += len(waiting[-1][0])
                if n_waiting > ENTRIES_PER_PACK:
                    yield packed(*map(np.concatenate, zip(*waiting)), buckets)
                    waiting, n_waiting = [], 0
        if waiting:
            yield packed(*map(np.concatenate, zip(*waiting)), buckets)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (met_in_bucket(table, edits) for table in by_block(batches))

    entries = lines.select("line_hash", "line").mapInArrow(index, "bucket int, keys binary, lengths binary, nodes binary")
    found = entries.repartition("bucket").sortWithinPartitions("bucket")
    return found.mapInArrow(meet, "key bigint, node bigint, size bigint, company bigint")


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``a`` becomes ``b`` with at most ``edits`` insertions, deletions and replacements.

    The table of distances between their beginnings is worked out a column at a
    time, and only ``edits`` rows to either side of the diagonal. Bits tell where a
    column rises or falls by one from row to row. Distances never fall along a
    diagonal, so the work ends as soon as the one that leads to the result exceeds ``edits``.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    start = len(os.path.commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix((a[::-1], b[::-1])))
    a, b = a[: len(a) - end], b[: len(b) - end]
    # Bit i + edits of a letter's mask: a[i] is that letter.
    masks: dict[str, int] = {}
    for i, letter in enumerate(a):
        masks[letter] = masks.get(letter, 0) | 1 << i + edits
    lowest_row, band = 1 << 2 * edits, (1 << 2 * edits + 1) - 1
    result = 1 << len(a) - len(b) + edits
    distance = max(0, len(a) - len(b))
    rises, falls = band >> edits + 1 << edits + 1, 0
    for t, letter in enumerate(b):
        same = masks.get(letter, 0) >> t & band
        # The band moves down by one row with each column.
        rises, falls = rises >> 1 | lowest_row, falls >> 1
        level = ((same & rises) + rises ^ rises | same | falls) & band
        if not level & result:
            distance += 1
            if distance > edits:
                return False
        right_up, right_down = (falls | band & ~(level | rises)) << 1 | 1, (rises & level) << 1
        rises, falls = (right_down | ~(level | right_up)) & band, level & right_up
    return True


def allowed_edits(n_chars: np.ndarray, edits: int) -> np.ndarray:
    return np.maximum(edits, (n_chars - MIN_CHARS_FOR_EDITS) // CHARS_PER_EDIT)


def letters_of(line: str) -> np.ndarray:
    return np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def letter_counts(line: str) -> np.ndarray:
    return np.bincount(letters_of(line) % LETTER_CLASSES, minlength=LETTER_CLASSES)


def run_counts(line: str) -> np.ndarray:
    letters = letters_of(line).astype(np.uint64)
    runs = (letters[:-2] * np.uint64(31) + letters[1:-1]) * np.uint64(31) + letters[2:]
    return np.bincount((runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.int64), minlength=RUN_CLASSES)


def alike(
    blocks: np.ndarray, n_chars: np.ndarray, letters: np.ndarray, edits: int, wanted: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """``earlier, later, difference``: rows of one block whose lengths and letters allow them to be near copies.

    ``blocks`` is sorted. All rows are compared with the next one, then with the one after it, and so on.
    With ``wanted``, only pairs are compared whose later row it marks.
    """
    allowed = allowed_edits(n_chars, edits)
    ends = np.searchsorted(blocks, blocks, side="right")
    rows = np.arange(len(blocks))
    for by in range(1, len(blocks)):
        rows = rows[rows + by < ends[rows]]
        if not len(rows):
            return
        asked = rows if wanted is None else rows[wanted[rows + by]]
        both = np.minimum(allowed[asked], allowed[asked + by])
        close = np.abs(n_chars[asked] - n_chars[asked + by]) <= both
        earlier, both = asked[close], both[close]
        difference = np.abs(letters[earlier] - letters[earlier + by]) @ np.ones(LETTER_CLASSES, dtype=np.float32)
        # An edit changes at most two counts by one.
        near = difference <= 2 * both
        yield earlier[near], earlier[near] + by, difference[near]


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by their first column, in tables that each end with the last row of a block."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            blocks = batch.column(0).to_numpy()
            last = int(np.searchsorted(blocks, blocks[-1]))
            if last or rest and rest[-1].column(0)[-1].as_py() != blocks[-1]:
                yield pa.Table.from_batches([*rest, batch.slice(0, last)])
                rest = []
            rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def letters_in(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["letters"].to_pylist()), dtype=np.uint8).reshape(-1, LETTER_CLASSES).astype(np.float32)


def nearest_candidates(blocks: DataFrame, edits: int) -> DataFrame:
    """``later, earlier, difference``: for lines that may be near copies, the earlier one of their block with the most similar letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            names = table["node"].to_numpy()
            least, best = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), -1)
            for earlier, later, difference in alike(table["block"].to_numpy(), table["n_chars"].to_numpy(), letters_in(table), edits):
                difference = difference.astype(np.int64)
                closer = difference < least[later]
                best[later[closer]], least[later[closer]] = earlier[closer], difference[closer]
            later = np.flatnonzero(best >= 0)
            columns = [pa.array(names[later]), pa.array(names[best[later]]), pa.array(least[later])]
            yield pa.RecordBatch.from_arrays(columns, ["later", "earlier", "difference"])

    ordered = blocks.repartition("block").sortWithinPartitions("block", "first", "node")
    return ordered.select("block", "node", "n_chars", "letters").mapInArrow(run, "later bigint, earlier bigint, difference bigint")


def copies(lines: list[str], pairs: Iterator[tuple[np.ndarray, np.ndarray]], edits: int) -> set[int]:
    """Those lines that are near copies of another one, of ``pairs`` of it and them."""
    # Counts beyond 8 bits are cut, which makes no two lines more different.
    runs = np.array([np.minimum(run_counts(line), 255) for line in lines], dtype=np.uint8).reshape(-1, RUN_CLASSES)
    allowed, found = allowed_edits(np.array([len(line) for line in lines], dtype=np.int64), edits), set()
    for others, asked in pairs:
        for at in range(0, len(asked), PAIRS_AT_ONCE):
            i, j = others[at : at + PAIRS_AT_ONCE], asked[at : at + PAIRS_AT_ONCE]
            a, b, both = runs[i], runs[j], np.minimum(allowed[i], allowed[j])
            # An edit takes away three runs of three letters at most, and adds as many.
            near = (np.maximum(a, b) - np.minimum(a, b)).sum(axis=1, dtype=np.int64) <= 6 * both
            for x, y, most in zip(i[near].tolist(), j[near].tolist(), both[near].tolist()):
                if y not in found and within_edits(lines[x], lines[y], most):
                    found.add(y)
    return found


def verified(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``line_hash`` of the later lines of those ``pairs`` that are near copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, lines = batch.num_rows, batch.column(1).to_pylist() + batch.column(2).to_pylist()
            found = sorted(i - n for i in copies(lines, iter([(np.arange(n), np.arange(n, 2 * n))]), edits))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(found, pa.int64()))], ["line_hash"])

    joined = pairs.join(texts.select(F.col("node").alias("earlier"), F.col("line").alias("a")), "earlier").join(
        texts.select(F.col("node").alias("later"), F.col("line").alias("b")), "later"
    )
    return joined.select("later", "a", "b").mapInArrow(run, "line_hash bigint").distinct()


def open_pairs(table: pa.Table, edits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``earlier, later``: rows of a block that may be near copies, where the later one is ``open``.

    Lines can meet under several keys. They are paired under the least of them alone.
    """
    blocks, key, is_open = (table[c].to_numpy() for c in ("block", "key", "open"))
    own = table["keys"].to_pylist()
    width = max(map(len, own))
    keys = np.array([k + [NO_ID] * (width - len(k)) for k in own])
    for earlier, later, _ in alike(blocks, table["n_chars"].to_numpy(), letters_in(table), edits, is_open):
        met_before = np.zeros(len(later), dtype=bool)
        for column in keys.T:
            theirs = column[later]
            met_before |= (theirs != NO_ID) & (theirs < key[later]) & (keys[earlier] == theirs[:, None]).any(axis=1)
        yield earlier[~met_before], later[~met_before]


def verified_in_blocks(blocks: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """``line_hash`` of the ``open`` lines that are near copies of any earlier one of a block.

    Only lines that may be part of such a pair are joined with their texts, and
    the pairs are verified where the lines of the block are.
    """

    def find_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            needed = np.zeros(table.num_rows, dtype=bool)
            for earlier, later in open_pairs(table, edits):
                needed[earlier] = needed[later] = True
            yield from table.filter(pa.array(needed)).to_batches()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            names, found = table["node"].to_numpy(), copies(table["line"].to_pylist(), open_pairs(table, edits), edits)
            yield pa.RecordBatch.from_arrays([pa.array(names[sorted(found)], pa.int64())], ["line_hash"])

    columns = ["block", "key", "node", "n_chars", "letters", "keys", "open", "first"]
    ordered = blocks.repartition("block").sortWithinPartitions("block", "first", "node").select(*columns)
    members = materialize(ordered.mapInArrow(find_members, ordered.schema), "open-blocks")
    needed = materialize(members.select("node").distinct(), "open-nodes")
    own = texts.select("node", "line").join(small_side(needed), "node")
    placed = members.join(own, "node").repartition("block").sortWithinPartitions("block", "first", "node")
    return placed.select(*columns, "line").mapInArrow(verify, "line_hash bigint").distinct()


def near_repeats(lines: DataFrame, edits: int) -> DataFrame:
    """``line_hash`` of the lines that come after a near copy: one within ``edits``, or more for long lines.

    ``lines`` has one row per place of a line: line_hash, line, doc, at. Nearly
    every line that has a near copy has it in the earlier line with the most similar letters,
    so that one is verified first; the others only for lines that are still open.
    """
    long = lines.where(F.length("line") >= MIN_CHARS_FOR_EDITS)
    # The same lines often meet under many keys. Any one of those will do to compare them.
    met = materialize(met_lines(long, edits).select(F.col("company").alias("key"), "node", "size").distinct(), "met-lines")
    asked = materialize(met.select(F.col("node").alias("line_hash")).distinct(), "asked-lines")
    firsts = (
        long.join(small_side(asked), "line_hash")
        .groupBy(F.col("line_hash").alias("node"))
        .agg(F.min(F.struct("doc", "at")).alias("first"), F.min("line").alias("line"))
    )
    texts = materialize(firsts, "met-texts")

    def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column(1).to_pylist()
            # Counts beyond 8 bits are cut, which makes no two lines more different.
            counts = [np.minimum(letter_counts(line), 255).astype(np.uint8).tobytes() for line in lines]
            sizes = pa.array([len(line) for line in lines], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts, pa.binary())], ["node", "n_chars", "letters"])

    letters = texts.select("node", "line").mapInArrow(count_letters, "node bigint, n_chars bigint, letters binary")
    facts = materialize(letters.join(texts.select("node", "first"), "node"), "met-letters")
    sizes = materialize(met.select("key", "size").distinct(), "met-sizes")
    blocks = in_parts(met.drop("size"), sizes, "key", LINES_PER_BLOCK).select("block", "key", "node")

    nearest = nearest_candidates(blocks.join(facts, "node"), edits).groupBy("later").agg(F.min(F.struct("difference", "earlier")).alias("x"))
    nearest = materialize(nearest.select("later", "x.earlier"), "nearest-lines")
    found = materialize(verified(nearest, texts, edits), "near-copies")
    still_open = nearest.join(found.withColumnRenamed("line_hash", "later"), "later", "left_anti").select(F.col("later").alias("node"))
    still_open = materialize(still_open.withColumn("open", F.lit(True)), "open-lines")
    # Most blocks have no open line. They are left out before their lines are brought together again.
    with_open = materialize(blocks.join(small_side(still_open), "node").select("block").distinct(), "unsettled-blocks")
    blocks = materialize(blocks.join(small_side(with_open), "block"), "unsettled-lines")
    nodes = materialize(blocks.select("node").distinct(), "unsettled-nodes")
    keys = met.join(small_side(nodes), "node").groupBy("node").agg(F.collect_list("key").alias("keys"))
    marked = blocks.join(facts, "node").join(small_side(still_open), "node", "left").withColumn("open", F.coalesce("open", F.lit(False)))
    return found.unionByName(verified_in_blocks(marked.join(keys, "node"), texts, edits))


def repeated_lines(docs: DataFrame, edits: int) -> DataFrame:
    """``doc, places`` for documents with lines to remove; ``docs`` has doc and text."""
    lines = (
        docs.select("doc", F.split("text", "\n").alias("lines"))
        .select("doc", F.posexplode_outer("lines").alias("at", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select("doc", "at", F.xxhash64("line").alias("line_hash"), "line")
    )
    places = lines.drop("line")
    firsts = places.groupBy("line_hash").agg(F.min(F.struct("doc", "at")).alias("first"), F.count("*").alias("n"))
    near = near_repeats(lines, edits).withColumn("near", F.lit(True))
    known = firsts.join(near, "line_hash", "left").where("n > 1 or near")
    return (
        places.join(known, "line_hash")
        .where(F.col("near").isNotNull() | (F.struct("doc", "at") != F.col("first")))
        .groupBy("doc")
        .agg(F.collect_set("at").alias("places"))
    )


def remove_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and without documents left with no word.

    Earlier means in a smaller ``doc_id``, or higher up in the same text. The
    first of several equal or similar lines stays. Similar lines differ in up to
    ``edits``, or in one edit for every ten characters beyond 40 if that is more. All columns are kept;
    ``n_chars``, where there is one, follows the new text. Blank
    lines, which only set paragraphs apart, null texts and texts that were blank
    before stay as they are; a repeated row counts as the same
    document and is treated alike.
    """
    doc = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), doc.alias("doc"), "text")
    repeated = materialize(repeated_lines(rows.select("doc", "text"), edits), "repeated-lines")
    joined = rows.join(small_side(repeated), "doc", "left")
    left = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "places"), lambda place: F.get(lines, place)
        ),
    )
    new = F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    cleaned = joined.withColumn("text", new).where(F.col("places").isNull() | F.col("text").rlike(r"\S"))
    return with_text(cleaned, docs.columns)
