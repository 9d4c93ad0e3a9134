"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the
same byte, the text can be cut for both, and the two tokens are linked. Common
ends are found by galloping: the shorter list of ends drives a search in the
longer one that doubles its steps until it has passed the wanted end, and then
looks between the last two steps. How often two token ids are linked in the
whole collection tells which ids correspond to each other.
"""

from __future__ import annotations

import hashlib
import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from biasfit.llm.packing import BYTE_LETTERS
from biasfit.llm.sides import small_side
from biasfit.workspace import materialize

# How byte-level tokenizers cut a text into words before they merge bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ends of the shorter list that are looked up together once their range is found.
ENDS_AT_ONCE = 256
# Tokens of finished documents that a task holds before it hands them on.
TOKENS_AT_ONCE = 2_000_000
COLUMNS = {
    "doc_id": pa.int64(),
    "n_a": pa.int64(),
    "n_b": pa.int64(),
    "n_groups": pa.int64(),
    "groups_sha256": pa.string(),
    "pairs": pa.list_(pa.int64()),
    "times": pa.list_(pa.int32()),
}
SCHEMA = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<int>"


class Vocabulary:
    """The bytes of each token id, and the id as text before each kind of separator."""

    def __init__(self, tokens: dict[int, bytes], inner: str, last: str):
        size = max(tokens) + 1
        self.tokens = [tokens.get(i, b"") for i in range(size)]
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)
        self.inner = np.array([f"{i}{inner}" for i in range(size)], dtype=object)
        self.last = np.array([f"{i}{last}" for i in range(size)], dtype=object)

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.tokens[i] for i in ids]) == data


@cache
def byte_level(file: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """The byte-level BPE of a tokenizer file's text, without its special tokens. Merges rank like the ids that they make."""
    described = json.loads(file)
    of_letter = {chr(code): b for b, code in BYTE_LETTERS.items()} | {chr(b): b for b in range(256) if b not in BYTE_LETTERS}
    special = {token["id"] for token in described["added_tokens"]}
    ranks = {bytes(map(of_letter.__getitem__, t)): i for t, i in described["model"]["vocab"].items() if i not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, Vocabulary({i: t for t, i in ranks.items()}, ",", "|")


@cache
def piece_level(model: bytes) -> tuple[SentencePieceProcessor, Vocabulary]:
    pieces = SentencePieceProcessor(model_proto=model)
    tokens = {}
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        tokens[i] = bytes([int(piece[1:-1], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
    return pieces, Vocabulary(tokens, ",", ";")


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in ``a`` and in ``b``, both strictly ascending, the values stand that both hold."""
    if len(a) > len(b):
        in_b, in_a = common_ends(b, a)
        return in_a, in_b
    n, at = len(b), 0
    found_a, found_b = [], []
    for start in range(0, len(a), ENDS_AT_ONCE):
        sought = a[start : start + ENDS_AT_ONCE]
        last, step = sought[-1], 1
        while at + step < n and b[at + step] < last:
            step *= 2
        end = bisect_left(b, last, at + step // 2, min(at + step + 1, n))
        place = np.searchsorted(b[at : end + 1], sought) + at
        hit = np.flatnonzero(b[np.minimum(place, n - 1)] == sought)
        found_a.append(hit + start)
        found_b.append(place[hit])
        at = end
        if at >= n:
            break
    if not found_a:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    return np.concatenate(found_a), np.concatenate(found_b)


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, a: Vocabulary, b: Vocabulary) -> str:
    """The groups between common ends as ``a1,a2|b1;a3|b2,b3``: the ids of both tokenizers, in order."""
    written = np.empty(len(ids_a) + len(ids_b), dtype=object)
    # Tokens of the other tokenizer that stand before each token: those of earlier groups, or of this one as well.
    sizes_a, sizes_b = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
    text_a, text_b = a.inner[ids_a], b.inner[ids_b]
    text_a[in_a], text_b[in_b] = a.last[ids_a[in_a]], b.last[ids_b[in_b]]
    written[np.arange(len(ids_a)) + np.repeat(in_b + 1 - sizes_b, sizes_a)] = text_a
    written[np.arange(len(ids_b)) + np.repeat(in_a + 1, sizes_b)] = text_b
    return "".join(written)[:-1]


def aligned(docs: DataFrame, byte_level_file: str, piece_model: bytes) -> DataFrame:
    """For each row of ``docs(doc_id, text)`` its counts, the digest of its groups, and its linked id pairs with their number.

    A pair holds the first tokenizer's id in its upper 32 bits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, a = byte_level(byte_level_file)
        pieces, b = piece_level(piece_model)
        rows, held = [], 0

        def align(doc_id: int | None, text: str | None) -> tuple:
            data = b" " + (text or "").encode()
            if len(data) > 1:
                ids_a, ids_b = encoding.encode_ordinary(f" {text}"), pieces.encode(text)
                if a.spells(ids_a, data) and b.spells(ids_b, data):
                    own_a, own_b = np.array(ids_a), np.array(ids_b)
                    in_a, in_b = common_ends(np.cumsum(a.lengths[own_a]), np.cumsum(b.lengths[own_b]))
                    pairs, times = np.unique(own_a[in_a] << 32 | own_b[in_b], return_counts=True)
                    digest = hashlib.sha256(groups_text(own_a, own_b, in_a, in_b, a, b).encode()).hexdigest()
                    return doc_id, len(ids_a), len(ids_b), len(in_a), digest, pairs, times
            return doc_id, 0, 0, 0, "", [], []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), COLUMNS.values())], list(COLUMNS))

        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                rows.append(align(doc_id.as_py(), text.as_py()))
                held += len(rows[-1][5]) + 100
                if held > TOKENS_AT_ONCE:
                    yield batch_of(rows)
                    rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def align(docs: DataFrame, byte_level_file: str, piece_model: bytes) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every row of ``docs(doc_id, text)``.

    The tokenizers are given as the contents of their files. Texts are encoded
    with a space in front and without special tokens. Texts that are null or
    empty, or that a tokenizer changes, have no tokens. Returns doc_id, n_a and n_b
    (tokens), n_groups (runs between common ends), n_links (pairs of tokens that
    end together), n_best (links of a pair that no other is more frequent than
    among those with its second id), count_sum (how often their pairs are linked in the
    collection, summed over the links) and groups_sha256 (see ``groups_text``;
    empty without tokens). Repeated rows count, and are returned, each time.
    Other columns are ignored.
    """
    rows = materialize(
        aligned(docs, byte_level_file, piece_model).withColumn("row", F.monotonically_increasing_id()), "aligned-texts"
    )
    links = rows.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", "x.pairs", "x.times")
    counts = materialize(links.groupBy("pairs").agg(F.sum("times").alias("count")), "linked-pairs")
    second = F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(second.alias("second")).agg(F.max("count").alias("highest"))
    ranked = materialize(
        counts.withColumn("second", second)
        .join(small_side(materialize(highest, "highest-counts")), "second")
        .select("pairs", "count", (F.col("count") == F.col("highest")).alias("best")),
        "ranked-pairs",
    )
    sums = (
        links.join(small_side(ranked), "pairs")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    )
    none = F.lit(0).cast("bigint")
    return rows.join(sums, "row", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"),
        "groups_sha256",
    )
